"""DuckDB statements that restate the wire rules, for checking the jobs.

They are written for DuckDB over views named after the log folder's
tables. Each constant is one complete statement; the fragments below are
the common table expressions they share.
"""

# java.lang.Double.parseDouble's accepted text (RE2 syntax, full match).
JDK_DOUBLE_RE2 = (
    r"[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:"
    r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?)[\x00-\x20]*"
)


def _status_ctes(table: str, arity: int, long_pos: int, double_pos: int | None) -> str:
    double_bad = (
        f" OR NOT regexp_full_match(fields[{double_pos}], '{JDK_DOUBLE_RE2}')" if double_pos else ""
    )
    return f"""
raw AS (
  SELECT topic, partition, "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN NULL ELSE replace(decode(value), chr(10), '') END AS p
  FROM {table}
), split AS (
  SELECT *, CASE WHEN p IS NULL THEN NULL
                 WHEN p <> '' AND rtrim(p, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(p, chr(9)), chr(9)) END AS fields
  FROM raw
), audited AS (
  SELECT *, CASE
      WHEN fields IS NULL OR len(fields) <> {arity} THEN 'bad_arity'
      WHEN NOT (regexp_full_match(fields[{long_pos}], '[+-]?[0-9]+')
                AND TRY_CAST(fields[{long_pos}] AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807){double_bad}
        THEN 'bad_number'
      WHEN fields[1] = '' THEN 'empty_key'
      ELSE 'ok' END AS status
  FROM split
)"""


IMPRESSION_AUDIT_CTES = _status_ctes("impression_log", 7, 7, 4)
CLICK_AUDIT_CTES = _status_ctes("click_log", 2, 2, None)

# DuckDB cannot read the JDK's f/d suffixes or surrounding control characters.
COST_FROM_TEXT = (
    "TRY_CAST(regexp_replace(regexp_replace(fields[4], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),"
    " '[fFdD]$', '') AS DOUBLE)"
)

PARSED_IMPRESSIONS_CTE = f"""
parsed AS (
  SELECT topic, partition, "offset", "timestamp",
         fields[1] AS request_id, fields[2] AS ad_id, fields[3] AS ad_title,
         {COST_FROM_TEXT} AS advertiser_cost,
         fields[5] AS app_id, fields[6] AS app_title,
         CAST(fields[7] AS BIGINT) AS impression_time
  FROM audited WHERE status = 'ok'
)"""

PARSED_CLICKS_CTE = """
parsed AS (
  SELECT topic, partition, "offset", "timestamp",
         fields[1] AS request_id, CAST(fields[2] AS BIGINT) AS click_time
  FROM audited WHERE status = 'ok'
)"""

PARSE_IMPRESSIONS_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE}
SELECT partition, "offset", "timestamp", request_id, ad_id, ad_title, advertiser_cost,
       app_id, app_title, impression_time
FROM parsed
"""

PARSE_CLICKS_SQL = f"""
WITH {CLICK_AUDIT_CTES}, {PARSED_CLICKS_CTE}
SELECT partition, "offset", "timestamp", request_id, click_time FROM parsed
"""

AUDIT_IMPRESSIONS_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}
SELECT partition, "offset", "timestamp", decode(value) AS payload, status FROM audited
"""

AUDIT_CLICKS_SQL = f"""
WITH {CLICK_AUDIT_CTES}
SELECT partition, "offset", "timestamp", decode(value) AS payload, status FROM audited
"""

CURRENT_IMPRESSIONS_SQL = f"""
WITH {IMPRESSION_AUDIT_CTES}, {PARSED_IMPRESSIONS_CTE}
SELECT request_id, ad_id, ad_title, advertiser_cost, app_id, app_title, impression_time
FROM parsed
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
"""

CURRENT_CLICKS_SQL = f"""
WITH {CLICK_AUDIT_CTES}, {PARSED_CLICKS_CTE}
SELECT request_id, click_time
FROM parsed
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
"""
