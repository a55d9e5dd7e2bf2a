"""Reference SQL of the batch warehouse jobs, in DuckDB's dialect.

Each constant states in plain SQL what the job of the same name returns,
over the tables registered as views under their own names. The tests run
them on DuckDB and compare with the Spark jobs.
"""

# Decoded live records of both topics (lists are 1-based in DuckDB).
DECODED = """
levy_msg AS (SELECT *, string_split(value, ',') AS p FROM levy_changes),
levy_dec AS (
  SELECT TRY_CAST(trim(p[1]) AS DECIMAL(18,2)) AS tax_amount, p[2] AS item_code, p[3] AS levy_id,
         p[4] AS reg_id, p[5] AS etl_date, p[6] AS op, TRY_CAST(trim(p[7]) AS BIGINT) AS seq,
         kafka_partition, msg_offset
  FROM levy_msg
  WHERE value IS NOT NULL AND value <> '' AND len(p) >= 7
    AND TRY_CAST(trim(p[1]) AS DECIMAL(18,2)) IS NOT NULL AND TRY_CAST(trim(p[7]) AS BIGINT) IS NOT NULL),
payer_msg AS (SELECT *, string_split(value, ',') AS p FROM payer_changes),
payer_dec AS (
  SELECT p[1] AS taxpayer_id, p[2] AS reg_id, p[3] AS etl_date, p[4] AS op,
         TRY_CAST(trim(p[5]) AS BIGINT) AS seq, kafka_partition, msg_offset
  FROM payer_msg
  WHERE value IS NOT NULL AND value <> '' AND len(p) >= 5 AND TRY_CAST(trim(p[5]) AS BIGINT) IS NOT NULL),
levy_live AS (SELECT tax_amount, item_code, levy_id, reg_id, etl_date, op, seq FROM levy_dec),
payer_live AS (SELECT taxpayer_id, reg_id, etl_date, op, seq FROM payer_dec),
touched AS (SELECT reg_id FROM levy_live UNION SELECT reg_id FROM payer_live)
"""

# Latest records per key: rank over all flags, then keep op = 'I', distinct.
_LATEST = """
{name} AS (
  SELECT DISTINCT * EXCLUDE (r) FROM (
    SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY seq DESC) AS r
    FROM ({src}) s WHERE seq IS NOT NULL AND {notnull})
  WHERE r = 1 AND op = 'I')
"""


def _latest(name: str, src: str, keys: str = "reg_id") -> str:
    notnull = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return _LATEST.format(name=name, src=src, keys=keys, notnull=notnull)


_BACKFILLED = """
levy_log AS (SELECT * FROM levy_live UNION
             SELECT * FROM levy_archive WHERE reg_id IN (SELECT reg_id FROM touched)),
payer_log AS (SELECT * FROM payer_live UNION
              SELECT * FROM payer_archive WHERE reg_id IN (SELECT reg_id FROM touched))
"""

_DETAIL = ("WITH " + DECODED + "," + _BACKFILLED + ","
           + _latest("levy_top", "SELECT * FROM levy_log") + ","
           + _latest("payer_top", "SELECT * FROM payer_log") + """,
levy_detail AS (SELECT p.taxpayer_id, l.reg_id, l.tax_amount, l.levy_id, l.item_code
                FROM payer_top p JOIN levy_top l ON p.reg_id = l.reg_id)
""")

_HISTORY_DETAIL = (_latest("levy_hist_top", "SELECT * FROM levy_archive") + ","
                   + _latest("payer_hist_top", "SELECT * FROM payer_archive") + """,
bootstrap AS (SELECT p.taxpayer_id, l.reg_id, l.tax_amount, l.levy_id, l.item_code
              FROM payer_hist_top p JOIN levy_hist_top l ON p.reg_id = l.reg_id)
""")

LEVY_DECODE_SQL = "WITH " + DECODED + " SELECT * FROM levy_dec"

PAYER_DECODE_SQL = "WITH " + DECODED + " SELECT * FROM payer_dec"

CDC_REJECTS_SQL = """
WITH l AS (SELECT *, string_split(value, ',') AS p FROM levy_changes),
     y AS (SELECT *, string_split(value, ',') AS p FROM payer_changes),
     r AS (
  SELECT topic, kafka_partition, msg_offset, value,
         CASE WHEN value IS NULL OR value = '' THEN 'empty'
              WHEN len(p) < 7 THEN 'too_few_fields'
              WHEN TRY_CAST(trim(p[1]) AS DECIMAL(18,2)) IS NULL OR TRY_CAST(trim(p[7]) AS BIGINT) IS NULL
                THEN 'bad_number' END AS reason
  FROM l
  UNION ALL
  SELECT topic, kafka_partition, msg_offset, value,
         CASE WHEN value IS NULL OR value = '' THEN 'empty'
              WHEN len(p) < 5 THEN 'too_few_fields'
              WHEN TRY_CAST(trim(p[5]) AS BIGINT) IS NULL THEN 'bad_number' END AS reason
  FROM y)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DECODE_BY_SCHEMA_SQL = """
WITH m AS (SELECT string_split(value, ',') AS p FROM levy_changes WHERE value IS NOT NULL)
SELECT TRY_CAST(trim(p[1]) AS DECIMAL(18,2)) AS tax_amount, p[2] AS item_code, p[3] AS levy_id,
       p[4] AS reg_id, p[5] AS etl_date, p[6] AS op, TRY_CAST(trim(p[7]) AS BIGINT) AS seq
FROM m
"""

LEVY_LATEST_SQL = ("WITH " + DECODED + ","
                   + _latest("t", "SELECT * FROM levy_live UNION ALL SELECT * FROM levy_archive")
                   + " SELECT * FROM t")

PAYER_LATEST_SQL = ("WITH " + DECODED + ","
                    + _latest("t", "SELECT * FROM payer_live UNION ALL SELECT * FROM payer_archive")
                    + " SELECT * FROM t")

LEVY_DETAIL_SQL = _DETAIL + " SELECT * FROM levy_detail"

LEVY_DETAIL_UNMATCHED_SQL = ("WITH " + DECODED + """,
levy_only AS (SELECT reg_id FROM levy_live EXCEPT SELECT reg_id FROM payer_live),
payer_only AS (SELECT reg_id FROM payer_live EXCEPT SELECT reg_id FROM levy_live),
levy_log AS (SELECT * FROM levy_live UNION
             SELECT * FROM levy_archive WHERE reg_id IN (SELECT reg_id FROM payer_only)),
payer_log AS (SELECT * FROM payer_live UNION
              SELECT * FROM payer_archive WHERE reg_id IN (SELECT reg_id FROM levy_only)),
""" + _latest("levy_top", "SELECT * FROM levy_log") + ","
    + _latest("payer_top", "SELECT * FROM payer_log") + """
SELECT p.taxpayer_id, l.reg_id, l.tax_amount, l.levy_id, l.item_code
FROM payer_top p JOIN levy_top l ON p.reg_id = l.reg_id
""")

LEVY_DETAIL_BY_LEVY_SQL = ("WITH " + DECODED + "," + _BACKFILLED + ","
                           + _latest("levy_top", "SELECT * FROM levy_log", "reg_id, levy_id") + ","
                           + _latest("payer_top", "SELECT * FROM payer_log") + """
SELECT p.taxpayer_id, l.reg_id, l.tax_amount, l.levy_id, l.item_code
FROM payer_top p JOIN levy_top l ON p.reg_id = l.reg_id
""")

LEVY_DETAIL_BOOTSTRAP_SQL = "WITH " + _HISTORY_DETAIL + " SELECT * FROM bootstrap"

_BEFORE = """,
before AS (SELECT * FROM bootstrap WHERE reg_id IN (SELECT reg_id FROM touched))
"""

LEVY_DETAIL_CHANGES_SQL = (_DETAIL + "," + _HISTORY_DETAIL + _BEFORE + """,
counted AS (
  SELECT taxpayer_id, reg_id, tax_amount, levy_id, item_code, sum(s) AS net FROM (
    SELECT *, -1 AS s FROM before UNION ALL SELECT *, 1 AS s FROM levy_detail)
  GROUP BY ALL HAVING sum(s) <> 0)
SELECT taxpayer_id, reg_id, tax_amount, levy_id, item_code,
       CASE WHEN net > 0 THEN 'I' ELSE 'D' END AS change
FROM counted, range(CAST(abs(net) AS BIGINT)) AS copies(i)
""")

PAYER_TOTAL_SQL = (_DETAIL + """
SELECT taxpayer_id, CAST(sum(tax_amount) AS DECIMAL(28,2)) AS tax_amount FROM levy_detail GROUP BY taxpayer_id
""")

PAYER_TOTAL_BY_ITEM_SQL = (_DETAIL + """
SELECT taxpayer_id, item_code, CAST(sum(tax_amount) AS DECIMAL(28,2)) AS tax_amount FROM levy_detail
GROUP BY taxpayer_id, item_code
""")

PAYER_TOTAL_BOOTSTRAP_SQL = ("WITH " + _HISTORY_DETAIL + """
SELECT taxpayer_id, CAST(sum(tax_amount) AS DECIMAL(28,2)) AS tax_amount FROM bootstrap GROUP BY taxpayer_id
""")

PAYER_TOTAL_CHANGES_SQL = (_DETAIL + "," + _HISTORY_DETAIL + _BEFORE + """,
b AS (SELECT taxpayer_id, CAST(sum(tax_amount) AS DECIMAL(28,2)) AS tax_amount FROM before GROUP BY taxpayer_id),
a AS (SELECT taxpayer_id, CAST(sum(tax_amount) AS DECIMAL(28,2)) AS tax_amount FROM levy_detail GROUP BY taxpayer_id)
SELECT taxpayer_id, tax_amount, 'D' AS change FROM b
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.taxpayer_id IS NOT DISTINCT FROM b.taxpayer_id
                                    AND a.tax_amount IS NOT DISTINCT FROM b.tax_amount)
UNION ALL
SELECT taxpayer_id, tax_amount, 'I' AS change FROM a
WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.taxpayer_id IS NOT DISTINCT FROM b.taxpayer_id
                                    AND a.tax_amount IS NOT DISTINCT FROM b.tax_amount)
""")

LEVY_ORPHANS_SQL = ("WITH " + DECODED + """
SELECT DISTINCT * FROM levy_live WHERE reg_id NOT IN (SELECT reg_id FROM payer_live WHERE reg_id IS NOT NULL)
""")

PAYER_ORPHANS_SQL = ("WITH " + DECODED + """
SELECT DISTINCT * FROM payer_live WHERE reg_id NOT IN (SELECT reg_id FROM levy_live WHERE reg_id IS NOT NULL)
""")

PAYER_HISTORY_FETCH_SQL = ("WITH " + DECODED + """
SELECT * FROM payer_archive WHERE reg_id IN (
  SELECT reg_id FROM levy_live WHERE reg_id NOT IN (SELECT reg_id FROM payer_live WHERE reg_id IS NOT NULL))
""")

LEVY_HISTORY_FETCH_SQL = ("WITH " + DECODED + """
SELECT * FROM levy_archive WHERE reg_id IN (
  SELECT reg_id FROM payer_live WHERE reg_id NOT IN (SELECT reg_id FROM levy_live WHERE reg_id IS NOT NULL))
""")

LEVY_HISTORY_BY_PAIR_SQL = ("WITH " + DECODED + """
SELECT a.* FROM levy_archive a
WHERE EXISTS (SELECT 1 FROM levy_live l WHERE l.reg_id = a.reg_id AND l.levy_id = a.levy_id)
""")

LEVY_BACKFILLED_LOG_SQL = "WITH " + DECODED + "," + _BACKFILLED + " SELECT * FROM levy_log"

PAYER_BACKFILLED_LOG_SQL = "WITH " + DECODED + "," + _BACKFILLED + " SELECT * FROM payer_log"

HISTORY_PAIRS_SQL = ("WITH " + DECODED + """
SELECT p.taxpayer_id, l.reg_id, l.tax_amount, l.levy_id, l.item_code
FROM payer_archive p JOIN levy_archive l ON p.reg_id = l.reg_id
WHERE l.reg_id IN (SELECT reg_id FROM touched)
""")

STREAM_LEVY_LATEST_SQL = ("WITH " + DECODED + "," + _latest("t", "SELECT * FROM levy_live")
                          + " SELECT * FROM t")

CDC_MESSAGE_INGEST_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, msg_offset) topic, kafka_partition, msg_offset, msg_key, value,
       broker_ts
FROM (SELECT * FROM levy_changes UNION ALL SELECT * FROM payer_changes)
"""

CDC_TYPED_STREAM_SQL = ("WITH " + DECODED + """
SELECT DISTINCT * FROM levy_dec
""")

PRIOR_TOTALS_SQL = (_DETAIL + "," + _HISTORY_DETAIL + """,
prior AS (SELECT taxpayer_id, CAST(sum(tax_amount) AS DECIMAL(28,2)) AS prior_total FROM bootstrap GROUP BY ALL)
SELECT d.*, prior_total FROM levy_detail d JOIN prior ON prior.taxpayer_id = d.taxpayer_id
""")

LEVY_CHANGE_OUTCOME_SQL = ("WITH " + DECODED + "," + _latest("holders", "SELECT * FROM payer_live UNION ALL SELECT * FROM payer_archive") + """,
newest AS (SELECT reg_id, max(seq) AS newest_seq
           FROM (SELECT reg_id, seq FROM levy_live UNION ALL SELECT reg_id, seq FROM levy_archive) GROUP BY ALL),
m AS (SELECT DISTINCT topic, kafka_partition, msg_offset FROM levy_changes),
d AS (SELECT DISTINCT * FROM levy_dec)
SELECT m.topic, m.kafka_partition, m.msg_offset, d.reg_id,
       CASE WHEN d.msg_offset IS NULL THEN 'rejected' WHEN newest_seq > d.seq THEN 'superseded'
            WHEN d.op IS DISTINCT FROM 'I' THEN 'withdrawn'
            WHEN d.reg_id NOT IN (SELECT reg_id FROM holders) THEN 'no_taxpayer' ELSE 'current' END AS outcome,
       newest_seq
FROM m LEFT JOIN d USING (kafka_partition, msg_offset) LEFT JOIN newest ON newest.reg_id = d.reg_id
""")
