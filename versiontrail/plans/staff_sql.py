"""Reference SQL (DuckDB dialect) for the staff jobs, as independent checks.

Each constant states in plain SQL what one job returns, over the tables
registered as views under their own names.  They are written from the load
rules, not from the Spark code, and the tests compare the two.
"""

from __future__ import annotations

TAB = "chr(9)"


def _valid(col: str, trim: str = "' ' || chr(9)") -> str:
    return f"regexp_full_match(trim({col}, {trim}), '[0-9]{{1,18}}')"


def _key(col: str, trim: str = "' ' || chr(9)") -> str:
    return f"CASE WHEN {_valid(col, trim)} THEN CAST(trim({col}, {trim}) AS BIGINT) END"


def load_ctes(k: int = 1) -> str:
    """Common steps of one load of snapshot ``k`` into staff_history."""
    return f"""
WITH snap AS (
    SELECT {_key('id')} AS id, first_name, last_name, company, role
    FROM staff_snapshots WHERE snap_id = {k} AND {_valid('id')}
),
snap_rows AS (SELECT DISTINCT * FROM snap),
snap_keys AS (SELECT id, count(*) AS n FROM snap_rows GROUP BY id),
hist AS (SELECT DISTINCT * FROM staff_history),
alone AS (
    SELECT id FROM hist GROUP BY id
    HAVING count(*) FILTER (WHERE flag IS NULL) > 0 OR count(*) FILTER (WHERE flag) > 1
    UNION
    SELECT id FROM snap_keys WHERE n > 1
),
clean AS (
    SELECT r.* FROM snap_rows r JOIN snap_keys k USING (id)
    WHERE k.n = 1 AND r.id NOT IN (SELECT id FROM alone)
),
load_time AS (SELECT as_of FROM snapshot_loads WHERE snap_id = {k}),
top_key AS (SELECT coalesce(max(sk_id), 0) AS m FROM staff_history),
open_h AS (SELECT * FROM hist WHERE flag AND id NOT IN (SELECT id FROM alone)),
labels AS (
    SELECT h.id AS h_id, c.id AS c_id, coalesce(h.id, c.id) AS id,
        CASE
            WHEN h.id IS NOT NULL AND c.id IS NOT NULL
                AND h.company IS NOT DISTINCT FROM c.company
                AND h.role IS NOT DISTINCT FROM c.role THEN 'NOCHANGE'
            WHEN c.id IS NULL THEN 'DELETE'
            WHEN h.id IS NULL THEN 'INSERT'
            ELSE 'UPDATE'
        END AS action
    FROM open_h h FULL OUTER JOIN clean c ON h.id = c.id
),
new_rows AS (
    SELECT c.id, c.first_name, c.last_name, c.company, c.role,
        CAST((SELECT m FROM top_key) + row_number() OVER (
            ORDER BY CASE WHEN l.action = 'INSERT' THEN 0 ELSE 1 END, c.id) AS BIGINT) AS sk_id,
        (SELECT as_of FROM load_time) AS effective_date,
        '9999-12-31 23:59:59' AS expiration_date, true AS flag, l.action
    FROM labels l JOIN clean c ON c.id = l.id
    WHERE l.action IN ('INSERT', 'UPDATE')
),
closed_now AS (
    SELECT h.id, h.first_name, h.last_name, h.company, h.role, h.sk_id, h.effective_date,
        (SELECT as_of FROM load_time) AS expiration_date, false AS flag, l.action
    FROM open_h h JOIN labels l ON l.id = h.id WHERE l.action IN ('DELETE', 'UPDATE')
)
"""


NEW_COLS = "id, first_name, last_name, company, role, sk_id, effective_date, expiration_date, flag"

STAFF_HISTORY_AFTER_SNAPSHOT_1 = load_ctes(1) + f"""
SELECT * FROM hist WHERE flag = false
UNION ALL
SELECT * FROM hist WHERE id IN (SELECT id FROM alone) AND (flag IS NULL OR flag)
UNION ALL
SELECT h.* FROM open_h h JOIN labels l ON l.id = h.id WHERE l.action = 'NOCHANGE'
UNION ALL
SELECT {NEW_COLS} FROM closed_now
UNION ALL
SELECT {NEW_COLS} FROM new_rows
"""

STAFF_CHANGES_AT_SNAPSHOT_1 = load_ctes(1) + """
SELECT h.id AS id_history, h.first_name AS first_name_history, h.last_name AS last_name_history,
    h.company AS company_history, h.role AS role_history, h.sk_id AS sk_id_history,
    h.effective_date AS effective_date_history, h.expiration_date AS expiration_date_history,
    h.flag AS flag_history, c.id AS id_current, c.first_name AS first_name_current,
    c.last_name AS last_name_current, c.company AS company_current, c.role AS role_current,
    l.action AS "Action"
FROM labels l LEFT JOIN open_h h ON h.id = l.h_id LEFT JOIN clean c ON c.id = l.c_id
"""

STAFF_FINGERPRINT_CHANGES_AT_SNAPSHOT_1 = load_ctes(1) + """
, hashed AS (
    SELECT coalesce(h.id, c.id) AS id,
        CASE WHEN h.id IS NOT NULL THEN md5(concat_ws('', h.company, h.role)) END AS hash_history,
        CASE WHEN c.id IS NOT NULL THEN md5(concat_ws('', c.company, c.role)) END AS hash_current
    FROM open_h h FULL OUTER JOIN clean c ON h.id = c.id
)
SELECT id, hash_history, hash_current,
    CASE WHEN hash_history IS NOT NULL AND hash_current IS NOT NULL AND hash_history = hash_current
             THEN 'NOCHANGE'
         WHEN hash_current IS NULL THEN 'DELETE'
         WHEN hash_history IS NULL THEN 'INSERT'
         ELSE 'UPDATE' END AS "Action"
FROM hashed
"""

UNCHANGED_AT_SNAPSHOT_1 = load_ctes(1) + """
SELECT h.* FROM open_h h JOIN labels l ON l.id = h.id WHERE l.action = 'NOCHANGE'
"""

INSERTED_AT_SNAPSHOT_1 = load_ctes(1) + f"""
SELECT {NEW_COLS} FROM new_rows WHERE action = 'INSERT'
"""

DELETED_AT_SNAPSHOT_1 = load_ctes(1) + f"""
SELECT {NEW_COLS} FROM closed_now WHERE action = 'DELETE'
"""

UPDATED_AT_SNAPSHOT_1 = load_ctes(1) + f"""
SELECT {NEW_COLS} FROM closed_now WHERE action = 'UPDATE'
UNION ALL
SELECT {NEW_COLS} FROM new_rows WHERE action = 'UPDATE'
"""

DELTA_AT_SNAPSHOT_1 = load_ctes(1) + f"""
SELECT {NEW_COLS}, 'closed' AS change FROM closed_now
UNION ALL
SELECT {NEW_COLS}, 'opened' AS change FROM new_rows
"""

KEY_OFFSETS_AT_SNAPSHOT_1 = load_ctes(1) + """
SELECT (SELECT m FROM top_key) AS max_sk,
    count(*) FILTER (WHERE action = 'INSERT') AS n_inserts,
    count(*) FILTER (WHERE action = 'UPDATE') AS n_updates,
    (SELECT m FROM top_key) + count(*) FILTER (WHERE action = 'INSERT') AS update_offset
FROM labels
"""

NAME_DRIFT_AT_SNAPSHOT_1 = load_ctes(1) + """
SELECT h.id, h.sk_id, h.first_name AS first_name_history, c.first_name AS first_name_current,
    h.last_name AS last_name_history, c.last_name AS last_name_current
FROM labels l JOIN open_h h ON h.id = l.id JOIN clean c ON c.id = l.id
WHERE l.action = 'NOCHANGE'
    AND (h.first_name IS DISTINCT FROM c.first_name OR h.last_name IS DISTINCT FROM c.last_name)
"""

CLEAN_SNAPSHOT_1 = f"""
WITH snap AS (
    SELECT DISTINCT {_key('id')} AS id, first_name, last_name, company, role
    FROM staff_snapshots WHERE snap_id = 1 AND {_valid('id')}
),
keys AS (SELECT id FROM snap GROUP BY id HAVING count(*) = 1)
SELECT * FROM snap WHERE id IN (SELECT id FROM keys)
"""

INITIAL_HISTORY_FROM_SNAPSHOT_1 = f"""
WITH clean AS ({CLEAN_SNAPSHOT_1})
SELECT id, first_name, last_name, company, role,
    CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS sk_id,
    (SELECT as_of FROM snapshot_loads WHERE snap_id = 1) AS effective_date,
    '9999-12-31 23:59:59' AS expiration_date, true AS flag
FROM clean
"""

SNAPSHOT_KEYS_PARSED = f"""
SELECT snap_id, id AS id_text, {_key('id')} AS id, coalesce({_valid('id')}, false) AS valid
FROM staff_snapshots
"""

SNAPSHOT_ROWS_CLASSIFIED = f"""
WITH rows AS (
    SELECT id, first_name, last_name, company, role, snap_id, snap_time, landed_at,
        count(*) AS n_copies, {_key('id')} AS key_value
    FROM staff_snapshots
    GROUP BY ALL
),
conflicts AS (
    SELECT snap_id, key_value FROM (
        SELECT DISTINCT snap_id, key_value, first_name, last_name, company, role
        FROM rows WHERE key_value IS NOT NULL
    ) GROUP BY snap_id, key_value HAVING count(*) > 1
)
SELECT r.*, CASE WHEN r.key_value IS NULL THEN 'bad_key'
                 WHEN c.key_value IS NOT NULL THEN 'conflict' ELSE 'clean' END AS status
FROM rows r LEFT JOIN conflicts c ON c.snap_id = r.snap_id AND c.key_value = r.key_value
"""

LATE_SNAPSHOT_ROWS = """
SELECT snap_id, id, landed_at, count(*) AS n_rows,
    CAST(max(epoch(landed_at) - epoch(snap_time)) AS BIGINT) AS delay_seconds
FROM staff_snapshots
WHERE epoch(landed_at) - epoch(snap_time) > 86400
GROUP BY snap_id, id, landed_at
"""

ON_TIME_SNAPSHOT_ROWS = """
SELECT id, first_name, last_name, company, role, snap_id, snap_time, landed_at
FROM staff_snapshots
WHERE epoch(landed_at) - epoch(snap_time) <= 86400
"""

DISTINCT_VALID_KEYS_NUMBERED = f"""
SELECT id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS seq
FROM (SELECT DISTINCT {_key('id')} AS id FROM staff_snapshots WHERE {_valid('id')})
"""

CONSECUTIVE_SNAPSHOT_DIFF = f"""
WITH typed AS (
    SELECT DISTINCT snap_id, {_key('id')} AS id, first_name, last_name, company, role
    FROM staff_snapshots WHERE {_valid('id')}
),
per_key AS (
    SELECT snap_id, id, count(*) = 1 AS ok, min(company) AS company, min(role) AS role
    FROM typed GROUP BY snap_id, id
),
pairs AS (
    SELECT p.id AS p_id, c.id AS c_id, coalesce(p.snap_id + 1, c.snap_id) AS snap_id,
        coalesce(p.id, c.id) AS id, p.ok AS p_ok, c.ok AS c_ok,
        p.company AS p_company, c.company AS c_company, p.role AS p_role, c.role AS c_role
    FROM (SELECT * FROM per_key WHERE snap_id < (SELECT max(snap_id) FROM staff_snapshots)) p
    FULL OUTER JOIN (SELECT * FROM per_key WHERE snap_id > 1) c
        ON c.snap_id = p.snap_id + 1 AND c.id = p.id
)
SELECT CAST(snap_id AS INTEGER) AS snap_id, id,
    CASE WHEN p_id IS NULL THEN 'added' WHEN c_id IS NULL THEN 'removed'
         WHEN p_company IS NOT DISTINCT FROM c_company AND p_role IS NOT DISTINCT FROM c_role
             THEN 'same' ELSE 'changed' END AS change
FROM pairs
WHERE coalesce(p_ok, true) AND coalesce(c_ok, true)
"""

HISTORY_FINGERPRINTS = """
SELECT sk_id, md5(concat_ws('', company, role)) AS hash_md5 FROM staff_history
"""

LARGEST_SURROGATE_KEY = """
SELECT CAST(coalesce(max(sk_id), 0) AS BIGINT) AS max_sk FROM staff_history
"""

SURROGATE_KEY_AUDIT = """
WITH d AS (SELECT DISTINCT * FROM staff_history),
per_key AS (SELECT sk_id, count(*) AS n FROM d GROUP BY sk_id)
SELECT (SELECT count(*) FROM staff_history) AS n_rows,
    (SELECT count(*) FROM d) AS n_distinct_rows,
    count(sk_id) AS n_keys, min(sk_id) AS min_sk, max(sk_id) AS max_sk,
    CAST(coalesce(max(sk_id) - min(sk_id) + 1 - count(sk_id), 0) AS BIGINT) AS n_gaps,
    count(*) FILTER (WHERE n > 1) AS n_shared
FROM per_key
"""

LOAD_TIMES_CHECKED = """
WITH latest AS (
    SELECT greatest(max(effective_date),
        max(CASE WHEN expiration_date <> '9999-12-31 23:59:59' THEN expiration_date END)) AS t
    FROM staff_history
)
SELECT snap_id, as_of, (SELECT t FROM latest) AS latest_change,
    coalesce(as_of >= (SELECT t FROM latest), true) AS allowed
FROM snapshot_loads
"""

OPEN_VERSIONS = "SELECT DISTINCT * FROM staff_history WHERE flag"
CLOSED_VERSIONS = "SELECT DISTINCT * FROM staff_history WHERE NOT flag"
DISTINCT_HISTORY_ROWS = "SELECT DISTINCT * FROM staff_history"
ALL_HISTORY_ROWS = "SELECT * FROM staff_history"

VERSIONS_VALID_MID_JUNE_2024 = """
SELECT id, sk_id, first_name, last_name, company, role FROM (
    SELECT DISTINCT * FROM staff_history
    WHERE effective_date <= '2024-06-15 00:00:00' AND '2024-06-15 00:00:00' < expiration_date
)
"""

VERSIONS_PER_KEY = """
SELECT id, count(*) AS n_versions, count(*) FILTER (WHERE flag) AS n_open,
    count(*) FILTER (WHERE flag IS NULL) AS n_unflagged,
    min(effective_date) AS first_effective, max(effective_date) AS last_effective
FROM (SELECT DISTINCT * FROM staff_history) GROUP BY id
"""

HISTORY_GAPS = """
WITH o AS (
    SELECT id, sk_id, effective_date,
        lag(expiration_date) OVER (PARTITION BY id ORDER BY effective_date, sk_id) AS gap_start,
        lag(sk_id) OVER (PARTITION BY id ORDER BY effective_date, sk_id) AS sk_id_before
    FROM (SELECT DISTINCT * FROM staff_history)
)
SELECT id, gap_start, effective_date AS gap_end, sk_id_before, sk_id AS sk_id_after FROM o
WHERE gap_start IS NOT NULL AND gap_start <> '9999-12-31 23:59:59' AND gap_start < effective_date
"""

VALUE_FLIPS = """
WITH o AS (
    SELECT *, lag(company, 1) OVER w AS b_company, lag(role, 1) OVER w AS b_role,
        lag(company, 2) OVER w AS a_company, lag(role, 2) OVER w AS a_role,
        lag(sk_id, 2) OVER w AS two_before
    FROM (SELECT DISTINCT * FROM staff_history)
    WINDOW w AS (PARTITION BY id ORDER BY effective_date, sk_id)
)
SELECT id, sk_id, company, role FROM o
WHERE two_before IS NOT NULL
    AND company IS NOT DISTINCT FROM a_company AND role IS NOT DISTINCT FROM a_role
    AND NOT (company IS NOT DISTINCT FROM b_company AND role IS NOT DISTINCT FROM b_role)
"""

CLOSED_VERSION_DURATIONS = """
SELECT id, sk_id,
    CAST(epoch(CAST(expiration_date AS TIMESTAMP)) - epoch(CAST(effective_date AS TIMESTAMP)) AS BIGINT)
        AS seconds
FROM (SELECT DISTINCT * FROM staff_history WHERE NOT flag)
"""

HEADCOUNT_AT_LOAD_TIMES = """
WITH v AS (SELECT DISTINCT sk_id, company, effective_date, expiration_date FROM staff_history),
t AS (SELECT DISTINCT effective_date AS as_of FROM staff_history)
SELECT t.as_of, v.company, count(DISTINCT v.sk_id) AS headcount
FROM t JOIN v ON v.effective_date <= t.as_of AND t.as_of < v.expiration_date
GROUP BY t.as_of, v.company
"""

HISTORY_TABLE_LISTED = """
SELECT coalesce(bool_or(table_schema = 'public' AND table_name = 'staff_dim'
    AND table_type = 'BASE TABLE'), false) AS "exists"
FROM table_catalog
"""

ASSIGNMENT_INITIAL_HISTORY = """
WITH rows AS (
    SELECT DISTINCT emp_id, project_code, alloc_pct, skills, site, note
    FROM assignment_snapshots WHERE snap_id = 1
),
keys AS (SELECT emp_id, project_code FROM rows GROUP BY ALL HAVING count(*) = 1)
SELECT r.*, CAST(row_number() OVER (ORDER BY r.emp_id, r.project_code) AS BIGINT) AS sk_id,
    (SELECT as_of FROM snapshot_loads WHERE snap_id = 1) AS effective_date,
    '9999-12-31 23:59:59' AS expiration_date, true AS flag
FROM rows r JOIN keys k USING (emp_id, project_code)
"""

SNAPSHOT_HISTORY_COLUMN_DRIFT = """
WITH s AS (
    SELECT column_name AS c FROM information_schema.columns
    WHERE table_name = 'staff_snapshots' AND column_name NOT IN ('snap_id', 'snap_time', 'landed_at')
),
h AS (
    SELECT column_name AS c FROM information_schema.columns
    WHERE table_name = 'staff_history'
        AND column_name NOT IN ('sk_id', 'effective_date', 'expiration_date', 'flag')
)
SELECT c AS "column", 'snapshot_only' AS side FROM s WHERE c NOT IN (SELECT c FROM h)
UNION ALL
SELECT c AS "column", 'history_only' AS side FROM h WHERE c NOT IN (SELECT c FROM s)
"""

LATE_ROW_IMPACT = f"""
WITH typed AS (
    SELECT snap_id, {_key('id')} AS id, first_name, last_name, company, role,
        epoch(landed_at) - epoch(snap_time) > 86400 AS late
    FROM staff_snapshots WHERE {_valid('id')}
),
late AS (
    SELECT snap_id, id, first_name, last_name, company, role, count(*) AS n_rows
    FROM typed WHERE late GROUP BY ALL
),
on_time AS (SELECT DISTINCT snap_id, id, first_name, last_name, company, role FROM typed WHERE NOT late)
SELECT l.snap_id, l.id, l.first_name, l.last_name, l.company, l.role,
    CASE WHEN NOT EXISTS (SELECT 1 FROM on_time o WHERE o.snap_id = l.snap_id AND o.id = l.id) THEN 'new_key'
         WHEN EXISTS (SELECT 1 FROM on_time o WHERE o.snap_id = l.snap_id AND o.id = l.id
             AND o.first_name IS NOT DISTINCT FROM l.first_name AND o.last_name IS NOT DISTINCT FROM l.last_name
             AND o.company IS NOT DISTINCT FROM l.company AND o.role IS NOT DISTINCT FROM l.role) THEN 'same'
         ELSE 'differs' END AS impact,
    l.n_rows
FROM late l
"""

SNAPSHOT_VALIDATION_REPORT = f"""
WITH rows AS (
    SELECT id, first_name, last_name, company, role, snap_id, snap_time, landed_at,
        count(*) AS n_copies, {_key('id')} AS key_value
    FROM staff_snapshots GROUP BY ALL
),
conflicts AS (
    SELECT snap_id, key_value FROM (
        SELECT DISTINCT snap_id, key_value, first_name, last_name, company, role
        FROM rows WHERE key_value IS NOT NULL
    ) GROUP BY snap_id, key_value HAVING count(*) > 1
),
classified AS (
    SELECT r.*, CASE WHEN r.key_value IS NULL THEN 'bad_key'
                     WHEN c.key_value IS NOT NULL THEN 'conflict' ELSE 'clean' END AS status
    FROM rows r LEFT JOIN conflicts c ON c.snap_id = r.snap_id AND c.key_value = r.key_value
)
SELECT * FROM (
    SELECT snap_id, 'null_key' AS problem, CAST(sum(n_copies) AS BIGINT) AS n
    FROM classified WHERE id IS NULL OR trim(id, ' ' || chr(9)) = '' GROUP BY snap_id
    UNION ALL
    SELECT snap_id, 'malformed_key', CAST(sum(n_copies) AS BIGINT)
    FROM classified WHERE key_value IS NULL AND trim(id, ' ' || chr(9)) <> '' GROUP BY snap_id
    UNION ALL
    SELECT snap_id, 'repeated_row', CAST(sum(n_copies - 1) AS BIGINT) FROM classified GROUP BY snap_id
    UNION ALL
    SELECT snap_id, 'conflicting_key', count(DISTINCT key_value) FROM classified WHERE status = 'conflict' GROUP BY snap_id
) WHERE n > 0
"""

HISTORY_VALIDATION_CHECKS = """
WITH d AS (SELECT DISTINCT * FROM staff_history)
SELECT * FROM (
    SELECT id, 'null_flag' AS problem, count(*) AS n FROM staff_history WHERE flag IS NULL GROUP BY id
    UNION ALL
    SELECT id, 'multiple_open', count(*) FROM d WHERE flag GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT a.id, 'overlap', count(*) FROM d a JOIN d b ON a.id = b.id AND a.sk_id < b.sk_id
        AND greatest(a.effective_date, b.effective_date) < least(a.expiration_date, b.expiration_date)
    GROUP BY a.id
    UNION ALL
    SELECT s.id, 'repeated_row', s.n - t.n FROM (SELECT id, count(*) AS n FROM staff_history GROUP BY id) s
        JOIN (SELECT id, count(*) AS n FROM d GROUP BY id) t ON s.id = t.id
) WHERE n > 0
"""
