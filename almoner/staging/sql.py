"""DuckDB SQL equivalents of the staging jobs over the line archive. Batch IDs are omitted because they are random."""

from almoner.functions.csv_cells import NULL_TOKENS
from almoner.staging.feeds import DONORS, FEEDS, STUDENTS, Feed


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def cell_columns_sql(feed: Feed) -> str:
    """Build the SELECT list that extracts the feed's columns from the ``records`` CTE."""
    header_by_column = {column: header for header, column in feed.headers.items()}
    return ", ".join(
        (
            f"cells[list_position(header, {_quote_literal(header_by_column[column])})] AS {column}"
            if column in header_by_column
            else f"CAST(NULL AS VARCHAR) AS {column}"
        )
        for column in feed.types
        if column != "student_id"
    )


_CELL_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_FEED_ROWS = (
    f"({index}, '{feed.name}', [{', '.join(map(_quote_literal, feed.headers))}])"
    for index, feed in enumerate(FEEDS)
)

RECORDS = f"""feeds(feed_number, feed, names) AS (VALUES {", ".join(_FEED_ROWS)}),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_CELL_PATTERN})(,({_CELL_PATTERN}))*') THEN [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || line_text, ',({_CELL_PATTERN})', 1)
    ] END AS texts
    FROM feed_lines
),
headed_lines AS (
    SELECT *, first_value(texts) OVER file AS header, row_number() OVER file AS line_number
    FROM lines JOIN feeds USING (feed)
    WINDOW file AS (PARTITION BY delivery_date, feed, file_name ORDER BY line_no)
),
records AS (
    SELECT delivery_date, feed, file_name, line_no, line_text, header,
           [CASE WHEN cell NOT IN ({", ".join(map(_quote_literal, NULL_TOKENS))}) THEN cell END FOR cell IN texts] AS cells,
           NOT coalesce(len(texts) <= len(header) AND list_has_all(names, header)
                        AND list_unique(header) = len(header), false) AS malformed
    FROM headed_lines WHERE line_number > 1 AND line_text <> ''
)"""

DELIVERIES = f"""{RECORDS},
delivered AS (
    SELECT delivery_date, feed, feed_number,
           (SELECT count(*) FROM records r WHERE r.delivery_date = d.delivery_date AND r.feed = f.feed) AS records,
           NOT EXISTS (FROM feed_lines l WHERE l.delivery_date = d.delivery_date AND l.feed = f.feed)
           OR EXISTS (FROM records r WHERE r.delivery_date = d.delivery_date AND r.feed = f.feed AND malformed) AS bad
    FROM (SELECT delivery_date, unnest(range({len(FEEDS)})) AS feed_number FROM feed_lines GROUP BY delivery_date) d
    JOIN feeds f USING (feed_number)
),
deliveries AS (
    SELECT *, min(feed_number) FILTER (bad) OVER (PARTITION BY delivery_date) AS first_bad FROM delivered
)"""

STAGE_DELIVERIES_SQL = f"""
WITH {DELIVERIES}
SELECT delivery_date, feed,
       CASE WHEN feed_number = first_bad THEN 'Failed' WHEN feed_number > first_bad THEN 'Skipped'
            ELSE 'Succeeded' END AS run_status,
       CASE WHEN run_status = 'Succeeded' THEN records END AS rows_read,
       first_bad IS NULL AS published,
       coalesce(delivery_date = max(delivery_date) FILTER (first_bad IS NULL) OVER (), false) AS in_staging
FROM deliveries
"""

_STUDENT_ID = """
printf('STU%05d', row_number() OVER (PARTITION BY delivery_date ORDER BY file_name, line_no)) AS student_id
"""

STAGED_STUDENTS_SQL = f"""
WITH {RECORDS}
SELECT delivery_date, {_STUDENT_ID}, {cell_columns_sql(STUDENTS)}, file_name AS src_file_name
FROM records WHERE feed = 'students' QUALIFY NOT bool_or(malformed) OVER (PARTITION BY delivery_date)
"""

STAGED_DONORS_SQL = f"""
WITH {RECORDS}
SELECT delivery_date, {cell_columns_sql(DONORS)}, file_name AS src_file_name
FROM records WHERE feed = 'donors' QUALIFY NOT bool_or(malformed) OVER (PARTITION BY delivery_date)
"""

MALFORMED_FEED_RECORDS_SQL = f"""
WITH {RECORDS} SELECT delivery_date, feed, file_name AS src_file_name, line_text FROM records WHERE malformed
"""

_KEYED_ROWS = (
    f"""SELECT delivery_date, feed, [{", ".join(feed.key)}] AS row_key, min([{", ".join(feed.types)}]) AS kept
    FROM (SELECT delivery_date, feed, {_STUDENT_ID}, {cell_columns_sql(feed)} FROM records WHERE feed = '{feed.name}')
    WHERE list_count(row_key) = len(row_key) GROUP BY ALL"""
    for feed in FEEDS
)

COMPARE_DELIVERIES_SQL = f"""
WITH {DELIVERIES},
keyed AS ({" UNION ALL ".join(_KEYED_ROWS)}),
pairs AS (
    SELECT delivery_date, feed, lag(delivery_date) OVER (PARTITION BY feed ORDER BY delivery_date) AS previous_date
    FROM deliveries WHERE first_bad IS NULL QUALIFY previous_date IS NOT NULL
),
versions AS (
    SELECT p.delivery_date, p.feed, min(kept) FILTER (k.delivery_date = previous_date) AS was,
           min(kept) FILTER (k.delivery_date = p.delivery_date) AS became
    FROM pairs p LEFT JOIN keyed k ON k.feed = p.feed GROUP BY p.delivery_date, p.feed, row_key
)
SELECT delivery_date, feed, count(became) FILTER (was IS NULL) AS added, count(was) FILTER (became IS NULL) AS vanished,
       count(was) FILTER (became IS NOT NULL AND was IS DISTINCT FROM became) AS changed,
       count(was) FILTER (was IS NOT DISTINCT FROM became) AS unchanged
FROM versions GROUP BY delivery_date, feed
"""

EXPORT_DONORS_CSV_SQL = f"""
SELECT {", ".join(f"nullif({column}, '') AS {column}" for column in DONORS.types)} FROM donor_raw
"""

STAGE_MULTILINE_DELIVERY_SQL = " UNION ALL ".join(
    f"""SELECT '{feed.table}' AS table_name, '{column}' AS column_name, count(*) AS records,
           count(*) - count(cell) AS null_cells,
           count(*) FILTER (contains(cell, chr(10)) OR contains(cell, chr(13))) AS multiline_cells,
           count(DISTINCT cell) AS distinct_values, coalesce(sum(length(cell)), 0)::BIGINT AS total_length
    FROM (SELECT if({column} IN ({", ".join(map(_quote_literal, NULL_TOKENS))}), NULL, {column}) AS cell FROM {feed.table})"""
    for feed in FEEDS
    for column in feed.headers.values()
)
