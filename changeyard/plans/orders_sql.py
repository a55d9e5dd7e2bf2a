"""Reference SQL of the batch order jobs, in DuckDB's dialect, over views named as the tables."""

_DECODED = """
WITH m AS (SELECT *, string_split(value, ',') AS p FROM order_events),
dec AS (
  SELECT line_id, channel, TRY_CAST(trim(p[1]) AS INTEGER) AS users, p[2] AS product,
         TRY_CAST(trim(p[3]) AS INTEGER) AS amount
  FROM m WHERE len(p) >= 3 AND TRY_CAST(trim(p[1]) AS INTEGER) IS NOT NULL
           AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL)
"""

ORDER_DECODE_SQL = _DECODED + " SELECT * FROM dec"

ORDER_UNION_SQL = _DECODED + """
SELECT * FROM dec WHERE channel = 'a' AND amount > 2
UNION ALL
SELECT * FROM dec WHERE channel = 'b' AND amount < 2
"""

ORDER_LAST_AMOUNT_SQL = _DECODED + """,
last AS (
  SELECT user_id, amount FROM (
    SELECT user_id, amount, row_number() OVER (
      PARTITION BY user_id ORDER BY ordered_at DESC NULLS LAST, order_id DESC) AS r
    FROM order_book WHERE user_id IS NOT NULL)
  WHERE r = 1)
SELECT d.line_id, d.users, CAST(coalesce(l.amount, 0) AS INTEGER) AS last_amount
FROM dec d LEFT JOIN last l ON d.users = l.user_id
"""

ORDER_STATIC_JOIN_SQL = _DECODED + """
SELECT d.line_id, b.order_id, d.users, b.product, d.amount
FROM dec d JOIN order_book b ON d.amount = b.amount WHERE d.channel = 'a'
"""

ORDER_PAIRS_SQL = _DECODED + """
SELECT a.line_id AS a_line_id, a.users AS a_users, a.product AS a_product,
       b.line_id AS b_line_id, b.users AS b_users, b.product AS b_product, a.amount
FROM dec a JOIN dec b ON a.amount = b.amount WHERE a.channel = 'a' AND b.channel = 'b'
"""

ORDER_PAIR_COUNT_SQL = "SELECT count(*) AS pair_count FROM (" + ORDER_PAIRS_SQL + ")"

ORDER_PAIR_USER_COUNTS_SQL = """
SELECT a_users AS users, count(*) FILTER (WHERE a_users IS NOT NULL AND b_product IS NOT NULL
                                          AND amount IS NOT NULL) AS pair_count
FROM (""" + ORDER_PAIRS_SQL + ") GROUP BY a_users"

ORDER_PAIRS_WINDOWED_SQL = _DECODED + """
SELECT a.line_id AS a_line_id, a.users AS a_users, a.product AS a_product,
       b.line_id AS b_line_id, b.users AS b_users, b.product AS b_product, a.amount
FROM (SELECT d.*, e.received_at FROM dec d JOIN order_events e USING (line_id)) a
JOIN (SELECT d.*, e.received_at FROM dec d JOIN order_events e USING (line_id)) b
  ON a.amount = b.amount
WHERE a.channel = 'a' AND b.channel = 'b'
  AND b.received_at BETWEEN a.received_at - INTERVAL 6 MINUTE AND a.received_at + INTERVAL 6 MINUTE
"""

ORDER_PAIRS_TEXT_SQL = """
SELECT concat_ws(',', a_users, a_product, amount, b_users, b_product, amount) AS value
FROM (""" + ORDER_PAIRS_SQL + ")"

ORDER_BOOK_SCAN_SQL = """
SELECT CAST(user_id AS BIGINT) AS users, product, amount FROM order_book WHERE amount > 1
"""

ORDER_BOOK_COUNT_SQL = "SELECT count(*) AS row_count FROM order_book WHERE amount > 1"

ORDER_FORMAT_SQL = _DECODED + """
SELECT line_id, 'Order{user=' || users || ', product=''' || product || ''', amount=' || amount || '}' AS value
FROM dec
"""
