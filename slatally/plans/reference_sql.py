"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each constant is an independent, deliberately plain formulation over the raw
tables registered as views under their own names: correlated subqueries and
cross joins instead of the windows and as-of joins the Spark plans use.  They
are slow and only meant for small tables; the test suite compares the jobs
with them.
"""

from __future__ import annotations


_STEPS = """
g AS (SELECT DISTINCT id, issueid, created FROM change_groups),
it AS (SELECT DISTINCT id, groupid, field, newvalue FROM change_items),
steps AS (
  SELECT it.id AS item_id, g.id AS group_id, g.issueid AS issue_id, g.created AS ts,
         CASE WHEN it.newvalue = '1' THEN 'open' ELSE 'close' END AS state
  FROM it JOIN g ON it.groupid = g.id
  WHERE lower(rtrim(it.field)) = 'status' AND it.newvalue IN ('1', '5')
)"""


_SCOPE = """
types AS (SELECT DISTINCT id, pname FROM issue_constants WHERE kind = 'IssueType'),
pairs AS (
  SELECT DISTINCT l.source_node_id AS issue_id, l.sink_node_id AS component_id
  FROM links l JOIN components c ON c.id = l.sink_node_id
  WHERE l.association_type = 'IssueComponent'
),
penalty AS (
  SELECT DISTINCT i.id AS issue_id FROM issues i
  JOIN types t ON t.id = i.issuetype
  JOIN pairs p ON p.issue_id = i.id
  WHERE t.pname = 'Инцидент' AND (i.resolution IS NULL OR i.resolution <> 2)
)"""

STATUS_STEPS = "WITH " + _STEPS + "\nSELECT item_id, group_id, issue_id, ts, state FROM steps"

LIFECYCLE_BOUNDS = "WITH " + _STEPS + """
SELECT issue_id,
       min(ts) FILTER (WHERE state = 'open') AS first_open,
       min(ts) FILTER (WHERE state = 'close') AS first_close,
       max(ts) FILTER (WHERE state = 'close') AS last_close
FROM steps GROUP BY issue_id"""


SCOPED_ISSUES = "WITH " + _SCOPE + """
SELECT s.scheme, i.id AS issue_id, p.component_id, i.pkey, i.issuetype
FROM issues i JOIN types t ON t.id = i.issuetype JOIN pairs p ON p.issue_id = i.id
CROSS JOIN (VALUES ('penalty'), ('incident_report'), ('reward')) s(scheme)
WHERE (s.scheme = 'penalty' AND t.pname = 'Инцидент' AND (i.resolution IS NULL OR i.resolution <> 2))
   OR (s.scheme = 'incident_report' AND t.pname = 'Инцидент' AND i.resolution <> 2)
   OR (s.scheme = 'reward' AND t.pname IN ('Инцидент', 'Изменение') AND i.resolution <> 2)"""

COMPONENT_PARAMS = """
WITH f AS (SELECT DISTINCT component_id, priority_id, factor FROM factors)
SELECT component_id,
  coalesce(max(factor) FILTER (WHERE priority_id = 996), 0) AS a,
  coalesce(max(factor) FILTER (WHERE priority_id = 995), 0) AS b,
  coalesce(max(factor) FILTER (WHERE priority_id = 997), 0) AS qpl,
  coalesce(max(factor) FILTER (WHERE priority_id = 998), 0) AS change_price,
  coalesce(max(factor) FILTER (WHERE priority_id = 999), 0) AS incident_price,
  max(factor) FILTER (WHERE priority_id = 1000) AS fee
FROM f GROUP BY component_id"""

MAX_PAYOUT = """
SELECT c.id AS component_id, c.cname,
  coalesce((SELECT max(factor) FROM factors f WHERE f.component_id = c.id AND f.priority_id = 996), 0)
  + coalesce((SELECT max(factor) FROM factors f WHERE f.component_id = c.id AND f.priority_id = 995), 0) AS max_payout
FROM components c"""

ISSUE_CUSTOM_FIELDS = """
SELECT issue AS issue_id,
  min(stringvalue) FILTER (WHERE customfield = 10510) AS responsible,
  max(numbervalue) FILTER (WHERE customfield = 11020) AS override
FROM custom_fields WHERE customfield IN (10510, 11020) GROUP BY issue"""

USER_LOOKUP = """
SELECT r.responsible,
  (SELECT min(u.id) FROM users u WHERE lower(rtrim(u.username)) = lower(rtrim(r.responsible))) AS user_id
FROM (SELECT DISTINCT stringvalue AS responsible FROM custom_fields
      WHERE customfield = 10510 AND stringvalue IS NOT NULL) r"""

PROJECT_COMPONENTS = "SELECT id AS component_id, cname FROM components WHERE project = 10070 ORDER BY cname"

GROUP_MEMBERS = "SELECT id AS membership_id, user_name FROM memberships WHERE group_name = 'infra-duty'"


_SIGNALS = """
svc AS (SELECT DISTINCT component_info AS service FROM owners WHERE sla_type = 2),
a AS (SELECT DISTINCT alertid, server, clock, subject, status FROM alerts),
sig AS (
  SELECT a.server, a.alertid, svc.service, make_timestamp(a.clock * 1000000) AS ts, f.is_ok, f.format, a.status, a.clock
  FROM a CROSS JOIN svc CROSS JOIN (VALUES
      (':PROBLEM', false, 'old'), (':OK', true, 'old'), ('PROBLEM: ', false, 'new'), ('OK: ', true, 'new')) f(tag, is_ok, format)
  WHERE (f.format = 'old' AND a.subject = svc.service || f.tag) OR (f.format = 'new' AND a.subject = f.tag || svc.service)
)"""

ALERT_SIGNALS = "WITH " + _SIGNALS + "\nSELECT server, alertid, service, ts, is_ok, format, status FROM sig"

_OUTAGES = """
months AS (
  SELECT range AS b, range + INTERVAL 1 MONTH AS e,
         CASE WHEN range < TIMESTAMP '2014-02-01' THEN 'old' ELSE 'new' END AS format
  FROM range(TIMESTAMP '2013-02-01', TIMESTAMP '2015-08-01', INTERVAL 1 MONTH)
),
probs AS (SELECT DISTINCT service, format, ts FROM sig WHERE NOT is_ok),
oks AS (SELECT DISTINCT service, format, ts FROM sig WHERE is_ok),
outages AS (
  SELECT p.service, m.b AS period_start, p.ts AS start_time,
         (SELECT min(o.ts) FROM oks o WHERE o.service = p.service AND o.format = p.format
            AND o.ts >= p.ts AND o.ts <= m.e) AS end_time
  FROM probs p JOIN months m ON m.format = p.format AND p.ts BETWEEN m.b AND m.e
)"""

OUTAGE_LIST = "WITH " + _SIGNALS + "," + _OUTAGES + """
SELECT service, period_start, start_time, end_time,
       CAST(epoch(end_time) - epoch(start_time) AS BIGINT) AS seconds
FROM outages ORDER BY start_time DESC, service, period_start"""

SERVICE_DOWNTIME = "WITH " + _SIGNALS + "," + _OUTAGES + """
SELECT service, period_start, count(*) AS outages, count(*) FILTER (WHERE end_time IS NULL) AS unfinished,
       sum(epoch(end_time) - epoch(start_time)) / 60.0 AS downtime_minutes
FROM outages GROUP BY service, period_start"""

UPTIME_LEDGER = "WITH " + _SIGNALS + "," + _OUTAGES + """
, dm AS (
  SELECT s.service, (SELECT sum(epoch(end_time) - epoch(start_time)) / 60.0 FROM outages o
                     WHERE o.service = s.service AND o.period_start = TIMESTAMP '2014-03-01' AND end_time IS NOT NULL) AS d
  FROM svc s
), x AS (
  SELECT service, d, 7000 * ((1 - d / 43200) - 0.996::DOUBLE) / (1 - 0.996::DOUBLE) AS x FROM dm
)
SELECT TIMESTAMP '2014-03-01' AS period_start, x.service AS component, TIMESTAMP '2014-03-01' AS date_uid,
       (SELECT min(owner) FROM owners o WHERE o.sla_type = 2 AND o.component_info = x.service) AS person_uid,
       'type of: month bonus' AS issuetype_uid, 21 AS bonustype_uid,
       CASE WHEN x.x < 0 THEN 0 ELSE x.x END AS bonus, CAST(-1 AS BIGINT) AS issueid, d AS downtime_minutes
FROM x"""

ALERT_AUDIT = """
SELECT DISTINCT subject, make_timestamp(clock * 1000000) AS ts FROM alerts
WHERE contains(subject, ': pos-gw')
  AND make_timestamp(clock * 1000000) BETWEEN TIMESTAMP '2014-03-01' AND TIMESTAMP '2014-04-01'
ORDER BY ts DESC, subject"""

OWNER_COUNTS = """
SELECT c.id AS component_id,
  greatest((SELECT count(*) FROM owners o WHERE o.sla_type = 0 AND lower(rtrim(o.component_info)) = lower(rtrim(c.cname))), 1) AS penalty_divisor,
  (SELECT count(DISTINCT owner) FROM owners o WHERE o.sla_type = 0 AND lower(rtrim(o.component_info)) = lower(rtrim(c.cname))) AS penalty_owners,
  greatest((SELECT count(DISTINCT owner) FROM owners o WHERE o.sla_type = 3 AND o.component_id = c.id), 1) AS fixed_divisor
FROM components c"""

COMPONENT_NAME_CONFLICTS = """
SELECT c.id AS component_id, c.cname, c.project, lower(rtrim(c.cname)) AS name_key,
  (SELECT count(*) FROM components d WHERE d.id <> c.id AND lower(rtrim(d.cname)) = lower(rtrim(c.cname))) AS others
FROM components c
WHERE EXISTS (SELECT 1 FROM components d WHERE d.id <> c.id AND lower(rtrim(d.cname)) = lower(rtrim(c.cname)))"""

STATUS_DRIFT = """
WITH g AS (SELECT DISTINCT id, issueid, created FROM change_groups),
it AS (SELECT DISTINCT id, groupid, field, newvalue FROM change_items),
ch AS (SELECT it.id, g.issueid, g.created AS ts, it.newvalue FROM it JOIN g ON it.groupid = g.id
       WHERE lower(rtrim(it.field)) = 'status'),
last AS (
  SELECT issueid, newvalue AS v, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY issueid ORDER BY ts DESC, id DESC) AS rn FROM ch
  ) WHERE rn = 1
)
SELECT i.id AS issue_id, i.pkey, i.issuestatus, l.v AS last_status, l.ts AS last_change
FROM issues i JOIN last l ON l.issueid = i.id
WHERE CAST(i.issuestatus AS VARCHAR) IS DISTINCT FROM l.v"""

def _fixed_ledger(first: str, stop: str) -> str:
    return f"""
WITH o AS (SELECT DISTINCT owner, component_id FROM owners WHERE sla_type = 3 AND component_id IS NOT NULL),
n AS (SELECT component_id, count(*) AS n FROM o GROUP BY component_id)
SELECT m.range AS period_start,
  coalesce((SELECT cname FROM components c WHERE c.id = o.component_id),
           (SELECT min(component_info) FROM owners w WHERE w.sla_type = 3 AND w.component_id = o.component_id)) AS component,
  m.range AS date_uid, o.owner AS person_uid, 'type of: month bonus' AS issuetype_uid,
  22 AS bonustype_uid,
  (SELECT max(factor) FROM factors f WHERE f.component_id = o.component_id AND f.priority_id = 1000) / n.n AS bonus,
  CAST(-1 AS BIGINT) AS issueid
FROM o JOIN n USING (component_id) CROSS JOIN range(TIMESTAMP '{first}', TIMESTAMP '{stop}', INTERVAL 1 MONTH) m"""


FIXED_LEDGER = _fixed_ledger("2014-03-01", "2014-04-01")
FIXED_BACKFILL = _fixed_ledger("2013-01-01", "2015-07-01")


UPTIME_BACKFILL = "WITH " + _SIGNALS + "," + _OUTAGES + """
, grid AS (SELECT s.service, m.b FROM svc s CROSS JOIN months m),
dm AS (
  SELECT g.service, g.b, (SELECT sum(epoch(end_time) - epoch(start_time)) / 60.0 FROM outages o
                          WHERE o.service = g.service AND o.period_start = g.b AND end_time IS NOT NULL) AS d
  FROM grid g
)
SELECT b AS period_start, service AS component, b AS date_uid,
       (SELECT min(owner) FROM owners o WHERE o.sla_type = 2 AND o.component_info = dm.service) AS person_uid,
       'type of: month bonus' AS issuetype_uid, 21 AS bonustype_uid,
       CASE WHEN 7000 * ((1 - d / 43200) - 0.996::DOUBLE) / (1 - 0.996::DOUBLE) < 0 THEN 0
            ELSE 7000 * ((1 - d / 43200) - 0.996::DOUBLE) / (1 - 0.996::DOUBLE) END AS bonus,
       CAST(-1 AS BIGINT) AS issueid, d AS downtime_minutes
FROM dm"""

UPTIME_INTERVAL = "WITH " + _SIGNALS + """
, one AS (
  SELECT DISTINCT service, ts, is_ok FROM sig
  WHERE (format = 'old' AND ts < TIMESTAMP '2014-02-01') OR (format = 'new' AND ts >= TIMESTAMP '2014-02-01')
),
paired AS (
  SELECT p.service, p.ts AS s,
         (SELECT min(o.ts) FROM one o WHERE o.service = p.service AND o.is_ok AND o.ts >= p.ts) AS e
  FROM one p WHERE NOT p.is_ok
),
merged AS (SELECT service, min(s) AS s, e FROM paired WHERE e IS NOT NULL GROUP BY service, e),
months AS (SELECT range AS b, range + INTERVAL 1 MONTH AS e
           FROM range(TIMESTAMP '2013-02-01', TIMESTAMP '2015-08-01', INTERVAL 1 MONTH)),
secs AS (
  SELECT v.service, m.b,
         sum(CASE WHEN x.s IS NULL THEN 0 ELSE greatest(epoch(least(x.e, m.e)) - epoch(greatest(x.s, m.b)), 0) END) AS secs
  FROM svc v CROSS JOIN months m LEFT JOIN merged x ON x.service = v.service AND x.s < m.e AND x.e > m.b
  GROUP BY v.service, m.b
)
SELECT service, b AS period_start, coalesce(secs, 0) / 60.0 AS downtime_minutes,
       greatest(0, 7000 * ((1 - coalesce(secs, 0) / 60.0 / 43200) - 0.996::DOUBLE) / 0.004::DOUBLE) AS bonus
FROM secs"""


OWNER_NAME_MISMATCHES = """
WITH o AS (
  SELECT owner, component_id, component_info, sla_type, count(*) AS copies FROM owners
  WHERE sla_type IN (0, 1, 3) GROUP BY owner, component_id, component_info, sla_type
),
j AS (
  SELECT o.*, c.cname,
    CASE WHEN o.component_id IS NULL THEN 'no_component_id'
         WHEN c.id IS NULL THEN 'unknown_component'
         WHEN lower(rtrim(o.component_info)) <> lower(rtrim(c.cname)) THEN 'name_differs'
         WHEN o.component_info <> c.cname THEN 'stored_differently' END AS problem
  FROM o LEFT JOIN components c ON c.id = o.component_id
)
SELECT owner, component_id, component_info, sla_type, cname, problem, copies FROM j WHERE problem IS NOT NULL"""

REPEATED_CHANGE_ROWS = """
SELECT 'change_groups' AS table_name, id AS row_id, count(*) AS copies,
       count(DISTINCT (id, issueid, author, created)) = 1 AS all_equal
FROM change_groups GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'change_items', id, count(*),
       count(DISTINCT (id, groupid, fieldtype, field, oldvalue, oldstring, newvalue, newstring)) = 1
FROM change_items GROUP BY id HAVING count(*) > 1"""

REFERENCE_INTEGRITY = """
WITH k AS (SELECT DISTINCT kind, id FROM issue_constants)
SELECT 'links' AS table_name, 'source_node_id' AS column_name, source_node_id AS missing_id, count(*) AS rows
FROM links WHERE source_node_id NOT IN (SELECT id FROM issues) GROUP BY source_node_id
UNION ALL
SELECT 'links', 'sink_node_id', sink_node_id, count(*) FROM links
WHERE association_type = 'IssueComponent' AND sink_node_id NOT IN (SELECT id FROM components) GROUP BY sink_node_id
UNION ALL
SELECT 'change_groups', 'issueid', issueid, count(*) FROM change_groups
WHERE issueid NOT IN (SELECT id FROM issues) GROUP BY issueid
UNION ALL
SELECT 'change_items', 'groupid', groupid, count(*) FROM change_items
WHERE groupid NOT IN (SELECT id FROM change_groups) GROUP BY groupid
UNION ALL
SELECT 'custom_fields', 'issue', issue, count(*) FROM custom_fields
WHERE issue NOT IN (SELECT id FROM issues) GROUP BY issue
UNION ALL
SELECT 'factors', 'component_id', component_id, count(*) FROM factors
WHERE component_id NOT IN (SELECT id FROM components) GROUP BY component_id
UNION ALL
SELECT 'issues', 'priority', priority, count(*) FROM issues
WHERE priority IS NOT NULL AND priority NOT IN (SELECT id FROM k WHERE kind = 'Priority') GROUP BY priority
UNION ALL
SELECT 'issues', 'issuetype', issuetype, count(*) FROM issues
WHERE issuetype IS NOT NULL AND issuetype NOT IN (SELECT id FROM k WHERE kind = 'IssueType') GROUP BY issuetype
UNION ALL
SELECT 'issues', 'resolution', resolution, count(*) FROM issues
WHERE resolution IS NOT NULL AND resolution NOT IN (SELECT id FROM k WHERE kind = 'Resolution') GROUP BY resolution
UNION ALL
SELECT 'issues', 'issuestatus', issuestatus, count(*) FROM issues
WHERE issuestatus IS NOT NULL AND issuestatus NOT IN (SELECT id FROM k WHERE kind = 'Status') GROUP BY issuestatus"""

LOOKUP_CONFLICTS = """
SELECT 'responsible' AS kind, CAST(issue AS VARCHAR) AS key_value, count(DISTINCT stringvalue) AS n_values
FROM custom_fields WHERE customfield = 10510 AND stringvalue IS NOT NULL GROUP BY issue HAVING count(DISTINCT stringvalue) > 1
UNION ALL
SELECT 'override', CAST(issue AS VARCHAR), count(DISTINCT numbervalue)
FROM custom_fields WHERE customfield = 11020 AND numbervalue IS NOT NULL GROUP BY issue HAVING count(DISTINCT numbervalue) > 1
UNION ALL
SELECT 'factor', component_id || '/' || priority_id, count(DISTINCT factor)
FROM factors GROUP BY component_id, priority_id HAVING count(DISTINCT factor) > 1
UNION ALL
SELECT 'user', lower(rtrim(username)), count(DISTINCT id) FROM users GROUP BY lower(rtrim(username)) HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'service_owner', component_info, count(DISTINCT owner)
FROM owners WHERE sla_type = 2 GROUP BY component_info HAVING count(DISTINCT owner) > 1"""


COMPONENT_MONTH_GRID = """
WITH o0 AS (SELECT * FROM owners WHERE sla_type = 0),
sel AS (
  SELECT c.id AS component_id, c.cname, count(*) AS n FROM components c
  JOIN o0 ON lower(rtrim(o0.component_info)) = lower(rtrim(c.cname)) GROUP BY c.id, c.cname
)
SELECT s.component_id, s.cname, m.range AS period_start,
  coalesce((SELECT max(factor) FROM factors f WHERE f.component_id = s.component_id AND f.priority_id = 996), 0) AS a,
  coalesce((SELECT max(factor) FROM factors f WHERE f.component_id = s.component_id AND f.priority_id = 995), 0) AS b,
  s.n AS divisor
FROM sel s CROSS JOIN range(TIMESTAMP '2013-01-01', TIMESTAMP '2015-07-01', INTERVAL 1 MONTH) m"""


OPEN_INCIDENT_STREAM = "WITH " + ",".join([_STEPS, _SCOPE]) + """
, ppairs AS (SELECT DISTINCT p.issue_id, p.component_id FROM pairs p JOIN penalty USING (issue_id)),
latest AS (
  SELECT issue_id, max(ts) FILTER (WHERE state = 'open') AS o, max(ts) FILTER (WHERE state = 'close') AS c
  FROM steps GROUP BY issue_id
)
SELECT pp.component_id, count(*) AS open_incidents, min(l.o) AS oldest_open
FROM ppairs pp JOIN latest l USING (issue_id)
WHERE l.o IS NOT NULL AND (l.c IS NULL OR l.o > l.c)
GROUP BY pp.component_id"""


TICKET_HISTORY = """
WITH g AS (SELECT DISTINCT id, issueid, created FROM change_groups),
it AS (SELECT DISTINCT id, groupid, lower(rtrim(field)) AS field, oldvalue, newvalue FROM change_items),
changes AS (
  SELECT i.id AS issue_id, it.field, g.created AS ts, it.id AS item_id, it.oldvalue, it.newvalue, i.created
  FROM it JOIN g ON g.id = it.groupid JOIN issues i ON i.id = g.issueid
  WHERE it.field IN ('status', 'priority', 'resolution', 'assignee')
),
points AS (
  SELECT issue_id, field, ts, newvalue AS value FROM changes
  QUALIFY row_number() OVER (PARTITION BY issue_id, field, ts ORDER BY item_id DESC) = 1
  UNION ALL
  SELECT issue_id, field, created, oldvalue FROM (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY issue_id, field ORDER BY ts, item_id) = 1
  ) WHERE ts > created
  UNION ALL
  SELECT i.id, f.field, i.created,
         CASE f.field WHEN 'status' THEN i.issuestatus::VARCHAR WHEN 'priority' THEN i.priority::VARCHAR
                      WHEN 'resolution' THEN i.resolution::VARCHAR ELSE i.assignee END
  FROM issues i CROSS JOIN (VALUES ('status'), ('priority'), ('resolution'), ('assignee')) f(field)
  WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.issue_id = i.id AND c.field = f.field)
),
differing AS (
  SELECT * FROM points
  WINDOW w AS (PARTITION BY issue_id, field ORDER BY ts)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT issue_id, field, ts AS valid_from, lead(ts) OVER (PARTITION BY issue_id, field ORDER BY ts) AS valid_to, value
FROM differing"""

ALARM_HISTORY = """
WITH a AS (SELECT DISTINCT * FROM alerts),
s AS (
  SELECT clock, sendto, status,
         CASE WHEN subject LIKE 'PROBLEM: %' THEN substr(subject, 10) WHEN subject LIKE 'OK: %' THEN substr(subject, 5)
              WHEN subject LIKE '%:PROBLEM' THEN left(subject, length(subject) - 8) ELSE left(subject, length(subject) - 3) END AS check_name,
         subject LIKE 'OK: %' OR (subject LIKE '%:OK' AND subject NOT LIKE 'PROBLEM: %') AS is_ok
  FROM a WHERE subject LIKE 'PROBLEM: %' OR subject LIKE 'OK: %' OR subject LIKE '%:PROBLEM' OR subject LIKE '%:OK'
),
p AS (
  SELECT *, min(clock) FILTER (WHERE is_ok) OVER (PARTITION BY check_name ORDER BY clock RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS over_at
  FROM s
)
SELECT check_name, TIMESTAMP '1970-01-01' + to_seconds(min(clock)) AS start_time, TIMESTAMP '1970-01-01' + to_seconds(over_at) AS end_time,
       over_at - min(clock) AS seconds, count(*) AS notices, count(DISTINCT sendto) AS recipients,
       count(DISTINCT sendto) FILTER (WHERE status = 1) AS reached
FROM p WHERE NOT is_ok GROUP BY check_name, over_at"""

TRACKER_LOAD = """
WITH raw AS (
  SELECT 'issues' AS t, count(*) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM issues)) AS d FROM issues
  UNION ALL SELECT 'links', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM links)) FROM links
  UNION ALL SELECT 'change_groups', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM change_groups)) FROM change_groups
  UNION ALL SELECT 'change_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM change_items)) FROM change_items
  UNION ALL SELECT 'custom_fields', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM custom_fields)) FROM custom_fields
),
clean AS (
  SELECT 'issues' AS t, count(*) AS k FROM (SELECT DISTINCT * FROM issues)
  UNION ALL SELECT 'links', count(*) FROM (SELECT DISTINCT * FROM links WHERE source_node_id IN (SELECT id FROM issues))
  UNION ALL SELECT 'change_groups', count(*) FROM (SELECT DISTINCT * FROM change_groups WHERE issueid IN (SELECT id FROM issues))
  UNION ALL SELECT 'change_items', count(*) FROM (SELECT DISTINCT * FROM change_items
    WHERE groupid IN (SELECT id FROM change_groups WHERE issueid IN (SELECT id FROM issues)))
  UNION ALL SELECT 'custom_fields', count(*) FROM (SELECT DISTINCT * FROM custom_fields WHERE issue IN (SELECT id FROM issues))
)
SELECT t AS table_name, n AS rows_in, n - d AS repeats, d - k AS orphans, k AS kept FROM raw JOIN clean USING (t)"""


ALL: dict[str, str] = {
    "status_steps": STATUS_STEPS,
    "lifecycle_bounds": LIFECYCLE_BOUNDS,
    "scoped_issues": SCOPED_ISSUES,
    "component_params": COMPONENT_PARAMS,
    "max_payout": MAX_PAYOUT,
    "issue_custom_fields": ISSUE_CUSTOM_FIELDS,
    "user_lookup": USER_LOOKUP,
    "project_components": PROJECT_COMPONENTS,
    "group_members": GROUP_MEMBERS,
    "alert_signals": ALERT_SIGNALS,
    "outage_list": OUTAGE_LIST,
    "service_downtime": SERVICE_DOWNTIME,
    "uptime_ledger": UPTIME_LEDGER,
    "alert_audit": ALERT_AUDIT,
    "owner_counts": OWNER_COUNTS,
    "component_name_conflicts": COMPONENT_NAME_CONFLICTS,
    "status_drift": STATUS_DRIFT,
    "fixed_ledger": FIXED_LEDGER,
    "owner_name_mismatches": OWNER_NAME_MISMATCHES,
    "repeated_change_rows": REPEATED_CHANGE_ROWS,
    "reference_integrity": REFERENCE_INTEGRITY,
    "lookup_conflicts": LOOKUP_CONFLICTS,
    "component_month_grid": COMPONENT_MONTH_GRID,
    "fixed_backfill": FIXED_BACKFILL,
    "uptime_backfill": UPTIME_BACKFILL,
    "uptime_interval": UPTIME_INTERVAL,
    "ticket_history": TICKET_HISTORY,
    "alarm_history": ALARM_HISTORY,
    "tracker_load": TRACKER_LOAD,
    # A stream's content after the whole input has arrived equals the batch result.
    "outage_stream": OUTAGE_LIST,
    "uptime_stream": UPTIME_BACKFILL,
    "open_incident_stream": OPEN_INCIDENT_STREAM,
}
