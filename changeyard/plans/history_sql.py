"""Reference SQL of the jobs over all versions, in DuckDB's dialect: plain rules, applied month by month or levy by levy."""

from changeyard.plans.warehouse_sql import DECODED

_DATED = "WITH " + DECODED + """,
levy_all AS (SELECT *, replace(etl_date, '-', '') AS day FROM (SELECT * FROM levy_live UNION SELECT * FROM levy_archive)
             WHERE regexp_full_match(replace(etl_date, '-', ''), '[0-9]{8}') AND reg_id IS NOT NULL AND seq IS NOT NULL),
payer_all AS (SELECT *, replace(etl_date, '-', '') AS day FROM (SELECT * FROM payer_live UNION SELECT * FROM payer_archive)
              WHERE regexp_full_match(replace(etl_date, '-', ''), '[0-9]{8}') AND reg_id IS NOT NULL AND seq IS NOT NULL)
"""

ARCHIVE_REFRESH_SQL = "WITH " + DECODED + """
SELECT * FROM levy_archive UNION ALL (SELECT * FROM levy_live EXCEPT SELECT * FROM levy_archive)
"""

LEVY_TAXPAYER_AS_OF_SQL = _DATED + """,
levies AS (SELECT *, row_number() OVER () AS n FROM levy_all WHERE op = 'I'),
holders AS (SELECT n, taxpayer_id FROM (
              SELECT l.n, p.taxpayer_id, p.op, rank() OVER (PARTITION BY l.n ORDER BY p.seq DESC) AS r
              FROM levies l JOIN payer_all p ON p.reg_id = l.reg_id AND p.day <= l.day)
            WHERE r = 1 AND op = 'I')
SELECT h.taxpayer_id, l.reg_id, l.tax_amount, l.levy_id, l.item_code, l.day AS load_date, l.seq
FROM levies l LEFT JOIN holders h ON h.n = l.n
"""

PAYER_TOTAL_MONTH_END_SQL = _DATED + """,
months AS (SELECT left(day, 6) AS month FROM levy_all UNION SELECT left(day, 6) FROM payer_all),
levy_top AS (SELECT * FROM (
    SELECT m.month, l.*, rank() OVER (PARTITION BY m.month, l.reg_id ORDER BY l.seq DESC) AS r
    FROM months m JOIN levy_all l ON left(l.day, 6) <= m.month) WHERE r = 1 AND op = 'I'),
payer_top AS (SELECT * FROM (
    SELECT m.month, p.*, rank() OVER (PARTITION BY m.month, p.reg_id ORDER BY p.seq DESC) AS r
    FROM months m JOIN payer_all p ON left(p.day, 6) <= m.month) WHERE r = 1 AND op = 'I')
SELECT p.month, p.taxpayer_id, CAST(sum(l.tax_amount) AS DECIMAL(28,2)) AS tax_amount
FROM payer_top p JOIN levy_top l ON l.month = p.month AND l.reg_id = p.reg_id GROUP BY ALL
"""

REGISTRATION_HOLDERS_SQL = _DATED + """,
days AS (SELECT reg_id, day, row_number() OVER (PARTITION BY reg_id ORDER BY day) AS n FROM (SELECT DISTINCT reg_id, day FROM payer_all)),
tops AS (SELECT d.reg_id, d.day, d.n, max(p.seq) AS top FROM days d JOIN payer_all p ON p.reg_id = d.reg_id AND p.day <= d.day GROUP BY ALL),
holders AS (SELECT DISTINCT t.reg_id, t.n, p.taxpayer_id
            FROM tops t JOIN payer_all p ON p.reg_id = t.reg_id AND p.day <= t.day AND p.seq = t.top WHERE p.op = 'I'),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY reg_id, taxpayer_id ORDER BY n) AS run FROM holders),
periods AS (SELECT reg_id, taxpayer_id, min(n) AS first, max(n) + 1 AS next FROM runs GROUP BY reg_id, taxpayer_id, run)
SELECT p.reg_id, p.taxpayer_id, a.day AS valid_from, b.day AS valid_to
FROM periods p JOIN days a ON a.reg_id = p.reg_id AND a.n = p.first LEFT JOIN days b ON b.reg_id = p.reg_id AND b.n = p.next
"""
