"""DuckDB SQL that computes the expected results of the mail queries."""

from costloom.queries.common_sql import IS_LIVE, MEASURES, USAGE_TOTALS, number

_HEADERS = {
    "customer_state": "Customer State",
    "customer_type": "Customer Type",
    "licensed_users": "Licensed Users",
    "active_users": "Users with at least 1 device",
    "used_storage_gb": "Storage_Used_In_GB",
    "s3_usage_gb": "S3_Usage_In_GB",
}

MESSAGES = """
SELECT message_id, internal_date_ms, payload,
       coalesce([h.value FOR h IN payload.headers IF h.name = 'Subject'][1], '') AS subject,
       epoch_ms(internal_date_ms) AT TIME ZONE 'UTC' AS received_at,
       epoch_ms(internal_date_ms)::DATE AS received_on,
       translate(subject, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
       CASE WHEN contains(folded, 'ap1 main weekly report') THEN 'ap1'
            WHEN contains(folded, 'govcloud weekly report') THEN 'gov'
            WHEN contains(folded, 'main weekly report') THEN 'us0' END AS family,
       CASE WHEN contains(subject, 'AP1') THEN 'ap1'
            WHEN contains(subject, 'GovCloud') THEN 'gov' ELSE 'us0' END AS deployment,
       regexp_replace(subject, '(?s)^.* on ', '') AS tail,
       CASE WHEN regexp_full_match(tail, '[0-9]{1,2} +[A-Za-z]{3} +[0-9]{4}')
            THEN try_strptime(tail, '%d %b %Y')::DATE END AS report_date,
       deployment || '_Complete_Report_' || received_on || '.csv' AS file_name
FROM (SELECT DISTINCT ON (message_id) * FROM mail_message)
"""

_MESSAGES_NEAR_ANCHOR = f"""
SELECT * FROM (
    SELECT *, unnest([date_trunc('month', received_on)::DATE, last_day(received_on) + 1]) AS anchor
    FROM ({MESSAGES}) WHERE family NOT NULL
) WHERE received_on >= anchor - 7 AND received_on < anchor + 7
"""

_PARTS = f"""
WITH parts AS (
    SELECT * EXCLUDE (payload), unnest(payload.mime_parts) AS part,
           (generate_subscripts(payload.mime_parts, 1) - 1)::INT AS part_pos
    FROM ({MESSAGES})
), encoded AS (
    SELECT parts.*, part.filename, part.body.data NOT NULL AS is_inline,
           rtrim(coalesce(part.body.data, kept.data), '=') AS code
    FROM parts LEFT JOIN (SELECT DISTINCT * FROM mail_attachment) kept
      ON kept.message_id = parts.message_id AND kept.attachment_id = part.body.attachment_id
    WHERE part.filename != ''
)
SELECT *,
       CASE WHEN code IS NULL THEN 'missing'
            WHEN regexp_full_match(code, '[A-Za-z0-9_-]*') AND length(code) % 4 != 1 THEN 'ok'
            ELSE 'undecodable' END AS status,
       CASE WHEN status = 'ok' THEN from_base64(
           translate(code, '-_', '+/') || repeat('=', (4 - length(code) % 4) % 4)) END AS content
FROM encoded
"""

_VALID_FILES = f"SELECT * FROM ({_PARTS}) WHERE status = 'ok' AND family NOT NULL"

LANDED_FILES = f"""
SELECT *, count(*) OVER (PARTITION BY file_name) - 1 AS replaced FROM ({_VALID_FILES})
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY internal_date_ms DESC, message_id, part_pos DESC) = 1
"""

# Matches one CSV field, including its trailing comma or newline.
_CSV_FIELD_PATTERN = r"""(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)[,\n]"""

_FIELDS = rf"""
WITH texts AS (
    SELECT message_id, part_pos,
           regexp_replace(try(decode(content)), '^\x{{FEFF}}', '') || chr(10) AS body
    FROM ({_VALID_FILES})
), tokens AS (
    SELECT message_id, part_pos, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(body, '{_CSV_FIELD_PATTERN}') AS found FROM texts)
    WHERE regexp_full_match(body, '(?:{_CSV_FIELD_PATTERN})*')
), lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (WHERE ends_with(token, chr(10))) OVER (
               PARTITION BY message_id, part_pos ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lines
    QUALIFY raw != '' OR count(*) OVER (PARTITION BY message_id, part_pos, line) > 1
)
SELECT message_id, part_pos,
       dense_rank() OVER (PARTITION BY message_id, part_pos ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY message_id, part_pos, line ORDER BY place) AS field_no,
       nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '') AS field
FROM filled
"""

_PIVOTED_COLUMNS = ", ".join(
    f"max(field) FILTER (WHERE header = '{header}') AS {name}"
    for name, header in _HEADERS.items()
)

# Parsed CSV records of the accepted files. The header row is record 0.
RECORDS = f"""
WITH fields AS MATERIALIZED ({_FIELDS}), headers AS (
    SELECT message_id, part_pos, field AS header, min(field_no) AS field_no FROM fields
    WHERE record_no = 0 AND field IN {tuple(_HEADERS.values())} GROUP BY 1, 2, 3
    QUALIFY count(*) OVER (PARTITION BY message_id, part_pos) = 6
)
SELECT message_id, part_pos, record_no, {_PIVOTED_COLUMNS}
FROM (FROM fields SEMI JOIN headers USING (message_id, part_pos))
LEFT JOIN headers USING (message_id, part_pos, field_no) GROUP BY 1, 2, 3
"""

MAIL_CLASSIFY = (
    f"SELECT message_id, deployment, report_date, file_name FROM ({MESSAGES})"
)

MAIL_SEARCH = f"SELECT message_id, anchor, family, subject, received_at FROM ({_MESSAGES_NEAR_ANCHOR})"

NEAREST_REPORT = f"""
SELECT anchor, family, message_id, report_date, abs(report_date - anchor)::INT AS distance_days
FROM ({_MESSAGES_NEAR_ANCHOR}) WHERE distance_days < 8
QUALIFY row_number() OVER (
    PARTITION BY anchor, family ORDER BY distance_days, internal_date_ms DESC, message_id) = 1
"""

_FINGERPRINT = "octet_length(content) AS n_bytes, sha256(content) AS content_sha256"

ATTACHMENT_EXTRACT = f"""
SELECT message_id, part_pos, filename, is_inline, status, {_FINGERPRINT} FROM ({_PARTS})
"""

ATTACHMENT_LAND = f"""
SELECT file_name, message_id, part_pos, {_FINGERPRINT}, replaced FROM ({LANDED_FILES})
"""

ATTACHMENT_ROWS = f"SELECT * FROM ({RECORDS}) WHERE record_no > 0"

FILES_WITHOUT_RECORDS = f"""
SELECT message_id, part_pos, file_name,
       if(count(record_no) = 0, 'rejected', 'header_only') AS status
FROM ({_VALID_FILES}) LEFT JOIN ({RECORDS}) USING (message_id, part_pos)
GROUP BY 1, 2, 3 HAVING count(record_no) <= 1
"""

USAGE_CSV_SCAN = f"""
SELECT file_name, received_on AS creation_date, {", ".join(_HEADERS)}
FROM ({LANDED_FILES}) JOIN ({ATTACHMENT_ROWS}) USING (message_id, part_pos)
"""

USAGE_FOLDER_HISTORY = f"""
WITH cells AS MATERIALIZED ({_FIELDS}), named AS (
    SELECT message_id, part_pos, record_no,
           trim(max(field) FILTER (WHERE header = 'Customer ID'), ' ') AS id_text,
           max(field) FILTER (WHERE header = 'Customer Name') AS customer_name
    FROM cells JOIN (
        SELECT message_id, part_pos, field AS header, min(field_no) AS field_no
        FROM cells WHERE record_no = 0 GROUP BY 1, 2, 3
    ) USING (message_id, part_pos, field_no) GROUP BY 1, 2, 3
)
SELECT deployment, try_cast(id_text AS BIGINT) AS customerid, received_on AS snapshot_date,
       customer_name, customer_state, customer_type, {IS_LIVE} AS is_live,
       {", ".join(f"coalesce({number(name, 6)}, 0) AS {name}" for name in MEASURES)}
FROM ({LANDED_FILES}) JOIN ({ATTACHMENT_ROWS}) USING (message_id, part_pos)
JOIN named USING (message_id, part_pos, record_no)
WHERE regexp_full_match(id_text, '[+-]?[0-9]+') AND customerid NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY file_name, customerid)
"""

USAGE_MAIL_INGEST = f"""
WITH expected AS (
    SELECT day::DATE AS anchor, unnest(['us0', 'ap1', 'gov']) AS family
    FROM generate_series(DATE '2023-09-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS months(day)
), chosen AS (
    SELECT anchor, family, message_id, file_name, part_pos
    FROM expected LEFT JOIN ({NEAREST_REPORT}) USING (anchor, family)
    LEFT JOIN (SELECT message_id, file_name FROM ({MESSAGES})) USING (message_id)
    LEFT JOIN (SELECT message_id, max(part_pos) AS part_pos FROM ({_VALID_FILES}) GROUP BY 1)
        USING (message_id)
)
SELECT anchor, family, message_id, file_name,
       CASE WHEN message_id IS NULL THEN 'no_mail' WHEN count(part_pos) = 0 THEN 'no_file'
            WHEN count(record_no) = 0 THEN 'rejected' ELSE 'ok' END AS status,
       {USAGE_TOTALS}
FROM chosen LEFT JOIN ({RECORDS}) USING (message_id, part_pos) GROUP BY 1, 2, 3, 4
"""

REPORT_DELIVERY_GAPS = f"""
WITH expected AS (
    SELECT unnest(['us0', 'ap1', 'gov']) AS family, day::DATE AS week_start
    FROM generate_series(DATE '2023-08-28', DATE '2024-02-26', INTERVAL 7 DAY) AS weeks(day)
)
SELECT e.family, week_start, count(DISTINCT message_id) AS deliveries,
       min(received_on - report_date)::INT AS delay_days,
       CASE WHEN deliveries = 0 THEN 'missing' WHEN delay_days > 1 THEN 'late'
            ELSE 'on_time' END AS status
FROM expected e LEFT JOIN ({_VALID_FILES}) f
  ON e.family = f.family AND report_date BETWEEN week_start AND week_start + 6
GROUP BY 1, 2
"""
