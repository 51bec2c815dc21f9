"""DuckDB SQL stating what some of the jobs return, over the stored tables as views.

The views carry the table names (shop_settings, run_profiles, order_headers,
order_items, manifest_lines, submission_acks, status_responses).  Each
constant is named for the relation it computes; shared steps are common
table expressions.  The default profile is 'daily' and the carrier 'DPD-NL'.
"""

# Missing-value tokens of the manifest reader, as an SQL list.
_NULL_TOKENS_SQL = (
    "'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', "
    "'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)

_SHOPS = """
names AS (
  SELECT DISTINCT trim(unnest(string_split(lower(enabled_shops), ','))) AS shop_key
  FROM run_profiles WHERE profile = 'daily'
),
shops AS (
  SELECT s.shop_key, s.shop_pattern, s.shop_letter
  FROM names n JOIN shop_settings s ON s.shop_key = n.shop_key
  WHERE n.shop_key <> ''
)"""

_OPEN_ITEMS = _SHOPS + """,
open_items AS MATERIALIZED (
  SELECT s.shop_key, h.order_ref, CAST(split_part(h.order_ref, '_', 1) AS BIGINT) AS order_id,
         h.placed_at, i.item_id, i.salutation, i.first_name, i.surname, i.zip, i.offer_ref, i.ean
  FROM order_headers h
  JOIN shops s ON ilike_escape(h.shop, s.shop_pattern, '\\')
  JOIN order_items i ON i.order_ref = h.order_ref
  WHERE h.active = 1
)"""

_ROWS = """
split_lines AS (
  SELECT file_name, line_no, line,
         list_transform(
           regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;"]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
         ) AS fields
  FROM manifest_lines
),
heads AS (SELECT file_name, fields AS names FROM split_lines WHERE line_no = 1),
raw_rows AS (
  SELECT d.file_name, d.line_no,
         d.fields[list_position(h.names, 'parcel_number')] AS parcel_number,
         d.fields[list_position(h.names, 'parcel_reference1')] AS parcel_ref,
         d.fields[list_position(h.names, 'recipient_zip')] AS recipient_zip
  FROM split_lines d JOIN heads h USING (file_name)
  WHERE d.line_no > 1 AND d.line <> ''
),
manifest_rows AS (
  SELECT file_name, line_no,
         CASE WHEN parcel_number IN (""" + _NULL_TOKENS_SQL + """) THEN NULL ELSE parcel_number END AS parcel_number,
         CASE WHEN parcel_ref IN (""" + _NULL_TOKENS_SQL + """) THEN NULL ELSE parcel_ref END AS parcel_ref,
         CASE WHEN recipient_zip IN (""" + _NULL_TOKENS_SQL + """) THEN NULL ELSE recipient_zip END AS recipient_zip
  FROM raw_rows
)"""

_PARCELS = _ROWS + """,
numbered_rows AS (
  SELECT *, split_part(parcel_ref, '_', 1) AS p FROM manifest_rows
),
valued_rows AS (
  SELECT *,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CASE WHEN regexp_matches(p, '[eE]') THEN TRY_CAST(TRY_CAST(p AS DOUBLE) AS DECIMAL(38, 18))
                   ELSE TRY_CAST(p AS DECIMAL(38, 18)) END END AS d
  FROM numbered_rows
),
parcels AS (
  SELECT file_name, line_no, parcel_number, parcel_ref, recipient_zip,
         CAST(d AS BIGINT) AS order_id, string_split(parcel_ref, '_')[2:] AS item_refs
  FROM valued_rows
  WHERE d IS NOT NULL AND d = floor(d)
    AND d BETWEEN -9223372036854775808 AND 9223372036854775807
)"""

_ASSIGNMENTS = _OPEN_ITEMS + "," + _PARCELS + """,
candidates AS (
  SELECT o.shop_key, o.order_ref, o.order_id, o.placed_at, o.item_id, o.offer_ref, o.ean, o.zip,
         p.file_name, p.line_no, p.parcel_number, p.item_refs
  FROM open_items o JOIN parcels p
    ON p.order_id = o.order_id AND o.zip IS NOT DISTINCT FROM p.recipient_zip
),
assignments AS (
  SELECT shop_key, item_id, order_id, order_ref, placed_at, zip, parcel_number, file_name, line_no
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY shop_key, item_id
      ORDER BY placed_at DESC NULLS LAST, order_ref ASC NULLS FIRST, file_name ASC NULLS FIRST,
               line_no ASC NULLS FIRST, offer_ref ASC NULLS FIRST, ean ASC NULLS FIRST) AS rn
    FROM candidates)
  WHERE rn = 1
),
requests AS (
  SELECT *, row_number() OVER (
    PARTITION BY shop_key ORDER BY placed_at DESC NULLS LAST, order_ref, item_id) AS request_seq
  FROM assignments
)"""

_PROCESS_IDS = """
acks_with_ids AS (
  SELECT *,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
      CASE WHEN json_type(body, '$.processStatusId') = 'VARCHAR'
                AND json_extract_string(body, '$.processStatusId') <> ''
             THEN json_extract_string(body, '$.processStatusId')
           WHEN json_type(body, '$.processStatusId') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN json_extract(body, '$.processStatusId')::VARCHAR
      END
    END AS process_id
  FROM submission_acks
),
poll_ids AS (
  SELECT shop_key, process_id, min(sent_at) AS first_sent_at
  FROM acks_with_ids WHERE process_id IS NOT NULL GROUP BY 1, 2
),
poll_list AS (
  SELECT shop_key, process_id,
         'https://api.example.invalid/shared/process-status/' || process_id AS url,
         row_number() OVER (PARTITION BY shop_key ORDER BY first_sent_at, process_id) AS poll_seq
  FROM poll_ids
)"""

ENABLED_SHOPS_SQL = "WITH " + _SHOPS + "\nSELECT shop_key, shop_pattern, shop_letter FROM shops"

OPEN_ITEMS_SQL = "WITH " + _OPEN_ITEMS + "\nSELECT * FROM open_items"

MANIFEST_ROWS_SQL = "WITH " + _ROWS + "\nSELECT * FROM manifest_rows"

LOAD_PARCELS_SQL = "WITH " + _PARCELS + "\nSELECT * FROM parcels"

MATCH_CANDIDATES_SQL = "WITH " + _ASSIGNMENTS + "\nSELECT * FROM candidates"

TRACKING_ASSIGNMENTS_SQL = "WITH " + _ASSIGNMENTS + "\nSELECT * FROM assignments"

SHIPMENT_REQUESTS_SQL = "WITH " + _ASSIGNMENTS + """
SELECT shop_key, request_seq, CAST((request_seq - 1) // 100 AS INTEGER) AS batch_no, order_id, item_id,
       parcel_number,
       '{"orderItems":[{"orderItemId":' || to_json(item_id) || '}],"shipmentReference":null,'
       || '"transport":{"transporterCode":"DPD-NL","trackAndTrace":'
       || coalesce(CAST(to_json(parcel_number) AS VARCHAR), 'null') || '}}' AS body
FROM requests"""

POLL_STATUS_LIST_SQL = "WITH " + _PROCESS_IDS + """
SELECT shop_key, process_id, url, poll_seq, CAST((poll_seq - 1) // 100 AS INTEGER) AS batch_no
FROM poll_list"""

UNMATCHED_OPEN_ITEMS_SQL = "WITH " + _ASSIGNMENTS + """
SELECT shop_key, item_id, order_ref, order_id, placed_at, zip FROM (
  SELECT o.*, row_number() OVER (
    PARTITION BY o.shop_key, o.item_id
    ORDER BY o.placed_at DESC NULLS LAST, o.order_ref ASC NULLS FIRST, o.offer_ref ASC NULLS FIRST,
             o.ean ASC NULLS FIRST) AS rn
  FROM open_items o
  WHERE NOT EXISTS (SELECT 1 FROM assignments a WHERE a.shop_key = o.shop_key AND a.item_id = o.item_id))
WHERE rn = 1"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT h.order_ref, h.active, h.shop, h.placed_at FROM order_headers h
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_ref = h.order_ref)"""

TOP_OPEN_EANS_SQL = "WITH " + _OPEN_ITEMS + """
SELECT CAST(row_number() OVER (ORDER BY open_rows DESC, ean) AS INTEGER) AS top_rank, ean, open_rows
FROM (SELECT ean, count(*) AS open_rows FROM open_items WHERE ean IS NOT NULL GROUP BY ean)
ORDER BY top_rank LIMIT 20"""

SHOP_MATCH_RATES_SQL = "WITH " + _ASSIGNMENTS + """
SELECT s.shop_key, coalesce(o.n, 0) AS open_items, coalesce(a.n, 0) AS matched,
       coalesce(o.n, 0) - coalesce(a.n, 0) AS unmatched,
       CASE WHEN coalesce(o.n, 0) > 0 THEN coalesce(a.n, 0) / o.n END AS match_rate
FROM shops s
LEFT JOIN (SELECT shop_key, count(DISTINCT item_id) AS n FROM open_items GROUP BY 1) o USING (shop_key)
LEFT JOIN (SELECT shop_key, count(*) AS n FROM assignments GROUP BY 1) a USING (shop_key)"""

BATCH_SUMMARY_SQL = "WITH " + _ASSIGNMENTS + """
SELECT shop_key, CAST((request_seq - 1) // 100 AS INTEGER) AS batch_no, count(*) AS requests,
       min(request_seq) AS first_seq, max(request_seq) AS last_seq, count(DISTINCT order_id) AS orders
FROM requests GROUP BY 1, 2"""

UNPARSED_REFERENCES_SQL = "WITH " + _PARCELS + """
SELECT r.file_name, r.line_no, r.parcel_number, r.parcel_ref,
  CASE WHEN r.parcel_ref IS NULL THEN 'null_ref'
       WHEN r.p = 'RET' THEN 'return'
       WHEN r.d IS NULL THEN CASE WHEN regexp_full_match(r.p, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  THEN 'out_of_range' ELSE 'not_numeric' END
       WHEN r.d <> floor(r.d) THEN 'fractional'
       ELSE 'out_of_range' END AS reason
FROM valued_rows r
WHERE NOT EXISTS (SELECT 1 FROM parcels p WHERE p.file_name = r.file_name AND p.line_no = r.line_no)"""


# Acknowledgements, polls and statuses ----------------------------------------------

_SUCCESS = "coalesce(http_status BETWEEN 200 AND 299, false)"

_IS_OBJECT = "(json_valid(body) AND json_type(body) = 'OBJECT')"


def _text_field(body: str, key: str) -> str:
    """A top-level field as text: strings as such, other JSON values as JSON text, JSON null as NULL."""
    path = f"'$.\"{key}\"'"
    safe = f"(CASE WHEN json_valid({body}) THEN {body} END)"
    return (
        f"CASE WHEN json_type({safe}) = 'OBJECT' THEN "
        f"CASE json_type({safe}, {path}) WHEN 'VARCHAR' THEN json_extract_string({safe}, {path}) "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract({safe}, {path}) AS VARCHAR) END END"
    )


_LATEST = """
latest AS (
  SELECT shop_key, process_status_id, polled_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_key, process_status_id
                                 ORDER BY polled_at DESC, body DESC) AS rn
    FROM status_responses WHERE """ + _SUCCESS + " AND " + _IS_OBJECT + """)
  WHERE rn = 1
),
latest_status AS (
  SELECT shop_key, process_status_id, polled_at,
         """ + _text_field("body", "status") + """ AS status,
         """ + _text_field("body", "entityId") + """ AS entity_id,
         """ + _text_field("body", "errorMessage") + """ AS error_message
  FROM latest
)"""

LATEST_PROCESS_STATUS_SQL = "WITH " + _LATEST + "\nSELECT * FROM latest_status"

REJECTED_SUBMISSIONS_SQL = "WITH " + _PROCESS_IDS + """
SELECT shop_key, item_id, parcel_number, sent_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN NOT (http_status BETWEEN 200 AND 299) THEN 'http_error'
            ELSE 'no_process_id' END AS reason,
       coalesce(""" + _text_field("body", "detail") + ", " + _text_field("body", "title") + """) AS detail
FROM acks_with_ids
WHERE http_status IS NULL OR NOT (http_status BETWEEN 200 AND 299) OR process_id IS NULL"""

FAILED_POLLS_SQL = "WITH " + _PROCESS_IDS + """
SELECT p.shop_key, p.process_id, count(s.shop_key) AS polls
FROM poll_list p
LEFT JOIN status_responses s
  ON s.shop_key = p.shop_key AND CAST(s.process_status_id AS VARCHAR) = p.process_id
GROUP BY 1, 2
HAVING NOT coalesce(bool_or(coalesce(s.http_status BETWEEN 200 AND 299, false)), false)"""

PENDING_PROCESSES_SQL = "WITH " + _PROCESS_IDS + "," + _LATEST + """
SELECT p.shop_key, p.process_id, l.status AS last_status, l.polled_at AS last_polled_at
FROM poll_list p LEFT JOIN latest_status l
  ON l.shop_key = p.shop_key AND l.process_status_id = TRY_CAST(p.process_id AS BIGINT)
WHERE l.shop_key IS NULL OR l.status = 'PENDING'"""

STATUS_OUTCOME_SUMMARY_SQL = "WITH " + _PROCESS_IDS + "," + _LATEST + """
SELECT p.shop_key,
       CASE WHEN l.shop_key IS NULL THEN 'NO_ANSWER' WHEN l.status IS NULL THEN 'NO_STATUS' ELSE l.status END AS outcome,
       count(DISTINCT p.process_id) AS processes
FROM poll_list p LEFT JOIN latest_status l
  ON l.shop_key = p.shop_key AND l.process_status_id = TRY_CAST(p.process_id AS BIGINT)
GROUP BY 1, 2"""

DUPLICATE_SUBMISSIONS_SQL = """
SELECT shop_key, item_id, count(DISTINCT sent_at) AS sends,
       list_sort(list_distinct(list(parcel_number) FILTER (WHERE parcel_number IS NOT NULL))) AS parcel_numbers,
       count(DISTINCT sent_at) FILTER (WHERE http_status BETWEEN 200 AND 299) AS accepted
FROM submission_acks WHERE item_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT sent_at) >= 2"""

_STATUS_MAP = """map_from_entries(list_transform(json_keys(body), lambda k: struct_pack(key := k, value :=
    CASE json_type(body, '$."' || k || '"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."' || k || '"')
         WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."' || k || '"') AS VARCHAR) END)))"""

STATUS_FIELDS_SQL = """
SELECT shop_key, process_status_id, polled_at, field,
       CASE json_type(body, '$."' || field || '"') WHEN 'VARCHAR' THEN json_extract_string(body, '$."' || field || '"')
            WHEN 'NULL' THEN NULL ELSE CAST(json_extract(body, '$."' || field || '"') AS VARCHAR) END AS value
FROM (SELECT *, unnest(json_keys(body)) AS field FROM status_responses
      WHERE """ + _SUCCESS + " AND " + _IS_OBJECT + ")"

STATUS_KEY_CATALOG_SQL = """
SELECT field, count(*) AS row_count,
       count(*) FILTER (WHERE json_type(body, '$."' || field || '"') = 'NULL') AS null_values,
       bool_or(json_type(body, '$."' || field || '"') IN ('OBJECT', 'ARRAY')) AS nested
FROM (SELECT *, unnest(json_keys(body)) AS field FROM status_responses
      WHERE """ + _SUCCESS + " AND " + _IS_OBJECT + """)
GROUP BY field"""

_REPORT = _ASSIGNMENTS + """,
answers AS (
  SELECT shop_key, process_status_id, polled_at,
         CASE WHEN """ + _IS_OBJECT + " THEN " + _STATUS_MAP + """ ELSE MAP() END AS fields
  FROM status_responses WHERE """ + _SUCCESS + """
),
report AS (
  SELECT a.shop_key, a.process_status_id, a.polled_at, a.fields['entityId'] AS entity_id,
         a.fields['status'] AS status, a.fields, r.order_id, r.item_id, r.parcel_number
  FROM answers a LEFT JOIN requests r ON r.shop_key = a.shop_key AND r.item_id = a.fields['entityId']
)"""

SHIPMENT_REPORT_SQL = "WITH " + _REPORT + "\nSELECT * FROM report"

UNKNOWN_ENTITY_STATUSES_SQL = "WITH " + _REPORT + """
SELECT shop_key, process_status_id, polled_at, entity_id FROM report WHERE item_id IS NULL"""

_LEDGER = _ASSIGNMENTS + "," + _LATEST + """,
last_acks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_key, item_id ORDER BY sent_at DESC, body DESC NULLS LAST) AS rn
    FROM (SELECT * FROM submission_acks)) WHERE rn = 1
),
last_ack_ids AS (
  SELECT shop_key, item_id, http_status,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
      CASE WHEN json_type(body, '$.processStatusId') = 'VARCHAR'
                AND json_extract_string(body, '$.processStatusId') <> ''
             THEN json_extract_string(body, '$.processStatusId')
           WHEN json_type(body, '$.processStatusId') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN json_extract(body, '$.processStatusId')::VARCHAR
      END
    END AS process_id
  FROM last_acks
),
ledger AS (
  SELECT r.shop_key, r.item_id, r.parcel_number, r.request_seq, a.http_status AS ack_status, a.process_id,
         l.status AS final_status,
         CASE WHEN a.shop_key IS NULL THEN 'not_sent'
              WHEN NOT coalesce(a.http_status BETWEEN 200 AND 299, false) OR a.process_id IS NULL THEN 'rejected'
              WHEN l.status = 'SUCCESS' THEN 'confirmed'
              WHEN l.status IN ('FAILURE', 'TIMEOUT') THEN 'failed'
              ELSE 'pending' END AS state
  FROM requests r
  LEFT JOIN last_ack_ids a ON a.shop_key = r.shop_key AND a.item_id = r.item_id
  LEFT JOIN latest_status l ON l.shop_key = r.shop_key AND l.process_status_id = TRY_CAST(a.process_id AS BIGINT)
)"""

ITEM_LEDGER_SQL = "WITH " + _LEDGER + "\nSELECT * FROM ledger"

RESEND_CANDIDATES_SQL = "WITH " + _LEDGER + """
SELECT shop_key, item_id, parcel_number, state FROM ledger
WHERE state IN ('not_sent', 'rejected', 'failed') AND parcel_number IS NOT NULL"""

SHIPMENT_LEDGER_MERGE_SQL = """
SELECT shop_key, item_id, count(DISTINCT sent_at) AS sends, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at,
       arg_max(parcel_number, (sent_at, parcel_number, http_status)) AS last_parcel,
       arg_max(http_status, (sent_at, parcel_number, http_status)) AS last_status
FROM submission_acks WHERE item_id IS NOT NULL GROUP BY 1, 2"""


# Manifest checks --------------------------------------------------------------------

_ARRIVALS = """
arrivals AS (SELECT file_name, min(arrived_at) AS arrived_at FROM manifest_lines GROUP BY 1)"""

DUPLICATE_PARCELS_SQL = "WITH " + _ROWS + "," + _ARRIVALS + """
SELECT parcel_number, count(*) AS lines, count(DISTINCT r.file_name) AS files,
       list_sort(list_distinct(list(parcel_ref) FILTER (WHERE parcel_ref IS NOT NULL))) AS refs,
       min(a.arrived_at) AS first_arrival, max(a.arrived_at) AS last_arrival
FROM manifest_rows r LEFT JOIN arrivals a USING (file_name)
WHERE parcel_number IS NOT NULL
GROUP BY parcel_number HAVING count(*) >= 2"""

_FILE_HEADERS = """
file_headers AS (
  SELECT file_name, max(line) FILTER (WHERE line_no = 1) AS header,
         count(*) FILTER (WHERE line_no > 1) AS data_lines
  FROM manifest_lines GROUP BY 1
)"""

MANIFEST_HEADER_VARIANTS_SQL = "WITH " + _FILE_HEADERS + """
SELECT header, count(*) AS files, sum(data_lines) AS data_lines,
       CAST(len(string_split(header, ';')) AS INTEGER) AS column_count
FROM file_headers GROUP BY header"""

MANIFEST_FILE_INVENTORY_SQL = "WITH " + _FILE_HEADERS + "," + _ARRIVALS + "," + _PARCELS + """
SELECT f.file_name, a.arrived_at, f.header, f.data_lines,
       list_contains(string_split(f.header, ';'), 'parcel_number')
         AND list_contains(string_split(f.header, ';'), 'parcel_reference1')
         AND list_contains(string_split(f.header, ';'), 'recipient_zip') AS complete,
       coalesce(p.n, 0) AS parsed, f.data_lines - coalesce(p.n, 0) AS dropped
FROM file_headers f LEFT JOIN arrivals a USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n FROM parcels GROUP BY 1) p USING (file_name)"""

NULL_TOKEN_COUNTS_SQL = "WITH " + _ROWS + """
SELECT column_name, token, count(*) AS lines FROM (
  SELECT 'parcel_number' AS column_name, parcel_number AS token FROM raw_rows
  UNION ALL SELECT 'parcel_reference1', parcel_ref FROM raw_rows
  UNION ALL SELECT 'recipient_zip', recipient_zip FROM raw_rows)
WHERE token IN (""" + _NULL_TOKENS_SQL + """)
GROUP BY 1, 2"""

PARCEL_NUMBER_FORMAT_ISSUES_SQL = "WITH " + _ROWS + """
SELECT file_name, line_no, parcel_number, parcel_ref FROM manifest_rows
WHERE parcel_number IS NULL OR NOT regexp_full_match(parcel_number, '[0-9]{14}')"""

FILE_ARRIVAL_DELAY_SQL = "WITH " + _ROWS + "," + _ARRIVALS + """,
ship_dates AS (
  SELECT d.file_name,
         TRY_STRPTIME(d.fields[list_position(h.names, 'shipping_date')], '%d-%m-%Y')::DATE AS ship_date,
         d.fields[list_position(h.names, 'shipping_date')] AS raw
  FROM split_lines d JOIN heads h USING (file_name)
  WHERE d.line_no > 1 AND d.line <> '' AND list_position(h.names, 'shipping_date') IS NOT NULL
)
SELECT s.file_name, max(ship_date) AS last_ship_date, CAST(a.arrived_at AS DATE) AS arrival_date,
       CAST(CAST(a.arrived_at AS DATE) - max(ship_date) AS INTEGER) AS delay_days
FROM ship_dates s JOIN arrivals a USING (file_name)
WHERE ship_date IS NOT NULL AND regexp_full_match(raw, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
GROUP BY s.file_name, a.arrived_at"""

MULTI_PARCEL_ORDERS_SQL = "WITH " + _PARCELS + """
SELECT order_id, count(DISTINCT parcel_number) AS parcels,
       list_sort(list_distinct(list(parcel_number) FILTER (WHERE parcel_number IS NOT NULL))) AS parcel_numbers,
       count(DISTINCT file_name) AS files
FROM parcels GROUP BY order_id HAVING count(DISTINCT parcel_number) >= 2"""

PARCEL_MASTER_UPSERT_SQL = "WITH " + _ROWS + "," + _ARRIVALS + """
SELECT parcel_number, last.parcel_ref, last.recipient_zip, last.file_name,
       first_arrival, last_arrival, sightings
FROM (
  SELECT parcel_number,
         arg_max({'parcel_ref': parcel_ref, 'recipient_zip': recipient_zip, 'file_name': r.file_name},
                 (a.arrived_at, r.file_name, line_no)) AS last,
         min(a.arrived_at) AS first_arrival, max(a.arrived_at) AS last_arrival,
         count(*) AS sightings
  FROM manifest_rows r JOIN arrivals a USING (file_name)
  WHERE parcel_number IS NOT NULL GROUP BY parcel_number)"""

# Orders against parcels ----------------------------------------------------------------

ORPHAN_PARCELS_SQL = "WITH " + _OPEN_ITEMS + "," + _PARCELS + """
SELECT file_name, line_no, parcel_number, parcel_ref, order_id, recipient_zip FROM parcels p
WHERE NOT EXISTS (SELECT 1 FROM open_items o WHERE o.order_id = p.order_id)"""

ZIP_MISMATCH_PARCELS_SQL = "WITH " + _OPEN_ITEMS + "," + _PARCELS + """,
order_zips AS (
  SELECT order_id, list_sort(list_distinct(coalesce(list(zip) FILTER (WHERE zip IS NOT NULL), []))) AS open_zips,
         bool_or(zip IS NULL) AS null_zip
  FROM open_items GROUP BY order_id
)
SELECT p.file_name, p.line_no, p.parcel_number, p.order_id, p.recipient_zip, z.open_zips,
       CASE WHEN p.recipient_zip IS NULL THEN false
            ELSE len(list_filter(z.open_zips, lambda x: upper(regexp_replace(x, '\\s', '', 'g'))
                 = upper(regexp_replace(p.recipient_zip, '\\s', '', 'g')))) > 0 END AS near_match
FROM parcels p JOIN order_zips z USING (order_id)
WHERE CASE WHEN p.recipient_zip IS NULL THEN NOT z.null_zip ELSE NOT list_contains(z.open_zips, p.recipient_zip) END"""

OVERLAPPING_SHOP_ITEMS_SQL = "WITH " + _OPEN_ITEMS + """
SELECT item_id, list_sort(list_distinct(list(shop_key))) AS shop_keys,
       list_sort(list_distinct(list(order_ref))) AS order_refs
FROM open_items GROUP BY item_id HAVING count(DISTINCT shop_key) >= 2"""

REPEATED_ITEM_IDS_SQL = """
SELECT item_id, count(*) AS row_count, count(DISTINCT order_ref) AS orders,
       list_sort(list_distinct(list(order_ref))) AS order_refs,
       count(*) - count(DISTINCT (order_ref, item_id, salutation, first_name, surname, zip, offer_ref, ean)) AS exact_repeats
FROM order_items GROUP BY item_id HAVING count(*) >= 2"""

INACTIVE_ORDERS_WITH_PARCELS_SQL = "WITH " + _PARCELS + """
SELECT h.order_ref, h.active, h.shop, count(*) AS parcels
FROM order_headers h JOIN parcels p
  ON p.order_id = CASE WHEN regexp_full_match(split_part(h.order_ref, '_', 1), '[+-]?[0-9]+')
                       THEN TRY_CAST(split_part(h.order_ref, '_', 1) AS BIGINT) END
WHERE (h.active IS NULL OR h.active <> 1)
  AND EXISTS (SELECT 1 FROM order_items i WHERE i.order_ref = h.order_ref)
GROUP BY h.order_ref, h.active, h.shop"""

SHOP_PATTERN_COVERAGE_SQL = """
SELECT s.shop_key, h.shop AS raw_shop, count(*) AS orders
FROM order_headers h JOIN shop_settings s ON ilike_escape(h.shop, s.shop_pattern, '\\')
WHERE h.shop IS NOT NULL GROUP BY 1, 2"""

UNASSIGNED_ACTIVE_ORDERS_SQL = "WITH " + _SHOPS + """,
active_items AS (
  SELECT h.order_ref, h.shop, count(*) AS item_rows
  FROM order_headers h JOIN order_items i USING (order_ref) WHERE h.active = 1 GROUP BY 1, 2
)
SELECT shop, count(*) AS orders, sum(item_rows) AS item_rows FROM active_items a
WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE ilike_escape(a.shop, s.shop_pattern, '\\'))
GROUP BY shop"""

FOREIGN_ITEM_REFS_SQL = "WITH " + _PARCELS + """,
order_item_ids AS (
  SELECT TRY_CAST(split_part(order_ref, '_', 1) AS BIGINT) AS order_id, list(item_id) AS ids
  FROM order_items WHERE regexp_full_match(split_part(order_ref, '_', 1), '[+-]?[0-9]+')
  GROUP BY 1
)
SELECT file_name, line_no, order_id, unknown_refs FROM (
  SELECT p.file_name, p.line_no, p.order_id,
         list_filter(p.item_refs, lambda t: t <> '' AND NOT list_contains(coalesce(o.ids, []), t)) AS unknown_refs
  FROM parcels p LEFT JOIN order_item_ids o USING (order_id))
WHERE len(unknown_refs) > 0"""

ITEM_SUFFIX_DISAGREEMENTS_SQL = "WITH " + _ASSIGNMENTS + """,
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY shop_key, item_id
      ORDER BY placed_at DESC NULLS LAST, order_ref ASC NULLS FIRST, file_name ASC NULLS FIRST,
               line_no ASC NULLS FIRST, offer_ref ASC NULLS FIRST, ean ASC NULLS FIRST) AS rn,
    row_number() OVER (
      PARTITION BY shop_key, item_id, list_contains(item_refs, item_id)
      ORDER BY placed_at DESC NULLS LAST, order_ref ASC NULLS FIRST, file_name ASC NULLS FIRST,
               line_no ASC NULLS FIRST, offer_ref ASC NULLS FIRST, ean ASC NULLS FIRST) AS rn_named
  FROM candidates
)
SELECT w.shop_key, w.item_id, w.parcel_number AS assigned_parcel, s.parcel_number AS suffix_parcel,
       s.file_name AS suffix_file, s.line_no AS suffix_line
FROM ranked w JOIN ranked s ON s.shop_key = w.shop_key AND s.item_id = w.item_id
 AND list_contains(s.item_refs, s.item_id) AND s.rn_named = 1
WHERE w.rn = 1 AND NOT list_contains(w.item_refs, w.item_id)"""

ZIP_NORMALIZED_REMATCH_SQL = "WITH " + _ASSIGNMENTS + """,
norm AS (
  SELECT DISTINCT o.shop_key, o.item_id FROM open_items o JOIN parcels p
    ON p.order_id = o.order_id
   AND upper(regexp_replace(o.zip, '\\s', '', 'g')) IS NOT DISTINCT FROM upper(regexp_replace(p.recipient_zip, '\\s', '', 'g'))
)
SELECT s.shop_key, coalesce(a.n, 0) AS matched_exact, coalesce(m.n, 0) AS matched_normalized,
       coalesce(m.n, 0) - coalesce(a.n, 0) AS gained
FROM shops s
LEFT JOIN (SELECT shop_key, count(*) AS n FROM assignments GROUP BY 1) a USING (shop_key)
LEFT JOIN (SELECT shop_key, count(*) AS n FROM norm GROUP BY 1) m USING (shop_key)"""

DAILY_SHIPMENT_COUNTS_SQL = "WITH " + _ASSIGNMENTS + """
SELECT shop_key, CAST(placed_at AS DATE) AS placed_date, count(*) AS requests,
       count(DISTINCT order_id) AS orders, count(DISTINCT (request_seq - 1) // 100) AS batches
FROM requests GROUP BY 1, 2"""

SHIP_LAG_BY_SHOP_SQL = "WITH " + _ASSIGNMENTS + "," + _ARRIVALS + """,
lags AS (
  SELECT a.shop_key,
         CASE WHEN a.placed_at IS NOT NULL THEN
           (epoch_us(r.arrived_at) - epoch_us(a.placed_at)) / 3600000000.0 END AS lag
  FROM assignments a JOIN arrivals r USING (file_name)
)
SELECT shop_key, count(lag) AS shipments, avg(lag) AS avg_hours, max(lag) AS max_hours
FROM lags GROUP BY shop_key"""

REPORT_SHOPS_SQL = "WITH " + _REPORT + "," + _PROCESS_IDS + """
SELECT s.shop_key, coalesce(r.n, 0) AS requests, coalesce(p.n, 0) AS polled, coalesce(t.n, 0) AS report_rows
FROM shops s
LEFT JOIN (SELECT shop_key, count(*) AS n FROM requests GROUP BY 1) r USING (shop_key)
LEFT JOIN (SELECT shop_key, count(*) AS n FROM poll_list GROUP BY 1) p USING (shop_key)
LEFT JOIN (SELECT shop_key, count(*) AS n FROM report GROUP BY 1) t USING (shop_key)"""

POLL_BATCHES_SQL = "WITH " + _PROCESS_IDS + """
SELECT shop_key, CAST((poll_seq - 1) // 100 AS INTEGER) AS batch_no,
       list(process_id ORDER BY poll_seq) AS process_ids, CAST(count(*) AS INTEGER) AS ids
FROM poll_list GROUP BY 1, 2"""

ACK_LATENCY_BY_SHOP_SQL = "WITH " + _ASSIGNMENTS + "," + _ARRIVALS + """,
first_acks AS (
  SELECT shop_key, item_id, min(sent_at) AS first_sent_at FROM submission_acks
  WHERE item_id IS NOT NULL GROUP BY 1, 2
),
latencies AS (
  SELECT a.shop_key, k.first_sent_at,
         (epoch_us(k.first_sent_at) - epoch_us(r.arrived_at)) / 3600000000.0 AS hours
  FROM assignments a JOIN arrivals r USING (file_name)
  LEFT JOIN first_acks k ON k.shop_key = a.shop_key AND k.item_id = a.item_id
)
SELECT shop_key, count(*) AS shipments, count(first_sent_at) AS acked,
       count(*) FILTER (WHERE hours < 0) AS early_acks,
       avg(hours) AS avg_hours, min(hours) AS min_hours, max(hours) AS max_hours
FROM latencies GROUP BY shop_key"""


UNKNOWN_SHOP_STATUSES_SQL = "WITH " + _SHOPS + """
SELECT shop_key, count(*) AS answers,
       count(*) FILTER (WHERE """ + _SUCCESS + """) AS successful,
       count(DISTINCT process_status_id) AS processes,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM status_responses r
WHERE NOT EXISTS (SELECT 1 FROM shops s WHERE s.shop_key = r.shop_key)
GROUP BY shop_key"""


STALE_OPEN_ITEMS_SQL = "WITH " + _ASSIGNMENTS + """,
backlog AS (""" + UNMATCHED_OPEN_ITEMS_SQL.split("WITH " + _ASSIGNMENTS, 1)[1] + """),
aged AS (
  SELECT *, (epoch_us((SELECT max(arrived_at) FROM manifest_lines)) - epoch_us(placed_at)) / 86400000000.0 AS age_days
  FROM backlog WHERE placed_at IS NOT NULL
)
SELECT * FROM aged WHERE age_days > 3"""


JOB_SQL: dict[str, str] = {
    "enabled_shops": ENABLED_SHOPS_SQL,
    "open_items": OPEN_ITEMS_SQL,
    "match_candidates": MATCH_CANDIDATES_SQL,
    "tracking_assignments": TRACKING_ASSIGNMENTS_SQL,
    "shipment_requests": SHIPMENT_REQUESTS_SQL,
    "poll_status_list": POLL_STATUS_LIST_SQL,
    "unmatched_open_items": UNMATCHED_OPEN_ITEMS_SQL,
    "orders_without_items": ORDERS_WITHOUT_ITEMS_SQL,
    "top_open_eans": TOP_OPEN_EANS_SQL,
    "shop_match_rates": SHOP_MATCH_RATES_SQL,
    "batch_summary": BATCH_SUMMARY_SQL,
    "unparsed_references": UNPARSED_REFERENCES_SQL,
    "latest_process_status": LATEST_PROCESS_STATUS_SQL,
    "rejected_submissions": REJECTED_SUBMISSIONS_SQL,
    "failed_polls": FAILED_POLLS_SQL,
    "pending_processes": PENDING_PROCESSES_SQL,
    "status_outcome_summary": STATUS_OUTCOME_SUMMARY_SQL,
    "duplicate_submissions": DUPLICATE_SUBMISSIONS_SQL,
    "status_fields": STATUS_FIELDS_SQL,
    "status_key_catalog": STATUS_KEY_CATALOG_SQL,
    "shipment_report": SHIPMENT_REPORT_SQL,
    "unknown_entity_statuses": UNKNOWN_ENTITY_STATUSES_SQL,
    "item_ledger": ITEM_LEDGER_SQL,
    "resend_candidates": RESEND_CANDIDATES_SQL,
    "shipment_ledger_merge": SHIPMENT_LEDGER_MERGE_SQL,
    "duplicate_parcels": DUPLICATE_PARCELS_SQL,
    "manifest_header_variants": MANIFEST_HEADER_VARIANTS_SQL,
    "manifest_file_inventory": MANIFEST_FILE_INVENTORY_SQL,
    "null_token_counts": NULL_TOKEN_COUNTS_SQL,
    "parcel_number_format_issues": PARCEL_NUMBER_FORMAT_ISSUES_SQL,
    "file_arrival_delay": FILE_ARRIVAL_DELAY_SQL,
    "multi_parcel_orders": MULTI_PARCEL_ORDERS_SQL,
    "parcel_master_upsert": PARCEL_MASTER_UPSERT_SQL,
    "orphan_parcels": ORPHAN_PARCELS_SQL,
    "zip_mismatch_parcels": ZIP_MISMATCH_PARCELS_SQL,
    "overlapping_shop_items": OVERLAPPING_SHOP_ITEMS_SQL,
    "repeated_item_ids": REPEATED_ITEM_IDS_SQL,
    "inactive_orders_with_parcels": INACTIVE_ORDERS_WITH_PARCELS_SQL,
    "shop_pattern_coverage": SHOP_PATTERN_COVERAGE_SQL,
    "unassigned_active_orders": UNASSIGNED_ACTIVE_ORDERS_SQL,
    "foreign_item_refs": FOREIGN_ITEM_REFS_SQL,
    "item_suffix_disagreements": ITEM_SUFFIX_DISAGREEMENTS_SQL,
    "zip_normalized_rematch": ZIP_NORMALIZED_REMATCH_SQL,
    "daily_shipment_counts": DAILY_SHIPMENT_COUNTS_SQL,
    "ship_lag_by_shop": SHIP_LAG_BY_SHOP_SQL,
    "report_shops": REPORT_SHOPS_SQL,
    "poll_batches": POLL_BATCHES_SQL,
    "ack_latency_by_shop": ACK_LATENCY_BY_SHOP_SQL,
    "unknown_shop_statuses": UNKNOWN_SHOP_STATUSES_SQL,
    "stale_open_items": STALE_OPEN_ITEMS_SQL,
}
