"""DuckDB SQL stating what the follow-up jobs return, in the plainest form: all pairs, then a choice.

The tables are views under their names, as for the other jobs.
"""

from tracklink.plans.reference_sql import (
    _ARRIVALS,
    _ASSIGNMENTS,
    _LATEST,
    _NULL_TOKENS_SQL,
    _PARCELS,
    _PROCESS_IDS,
    _SUCCESS,
    UNMATCHED_OPEN_ITEMS_SQL,
    _text_field,
)

_ALL_IDS = _PROCESS_IDS.replace(
    "FROM submission_acks", "FROM (SELECT * FROM submission_acks UNION ALL BY NAME SELECT * FROM resend_acks)"
)

RECOVERY_RUN_SQL = "WITH " + _ASSIGNMENTS + "," + _ALL_IDS + "," + _LATEST + """,
processes AS (
  SELECT a.shop_key, a.item_id, a.process_id, min(a.sent_at) AS first_sent_at, any_value(l.status) AS status
  FROM acks_with_ids a LEFT JOIN latest_status l
    ON l.shop_key = a.shop_key AND l.process_status_id = TRY_CAST(a.process_id AS BIGINT)
  WHERE a.http_status BETWEEN 200 AND 299 AND a.process_id IS NOT NULL
  GROUP BY 1, 2, 3
),
unsettled AS (
  SELECT * FROM requests r WHERE NOT EXISTS (
    SELECT 1 FROM processes p WHERE p.shop_key = r.shop_key AND p.item_id = r.item_id AND p.status = 'SUCCESS')
),
polls AS (
  SELECT p.* FROM processes p SEMI JOIN unsettled u ON u.shop_key = p.shop_key AND u.item_id = p.item_id
  WHERE p.status IS NULL OR p.status NOT IN ('FAILURE', 'TIMEOUT')
),
sends AS (
  SELECT * FROM unsettled u ANTI JOIN polls p ON p.shop_key = u.shop_key AND p.item_id = u.item_id
  WHERE u.parcel_number IS NOT NULL
),
actions AS (
  SELECT shop_key, 'poll' AS action, item_id, process_id,
         'https://api.example.invalid/shared/process-status/' || process_id AS payload,
         row_number() OVER (PARTITION BY shop_key ORDER BY first_sent_at, process_id, item_id) AS seq
  FROM polls
  UNION ALL
  SELECT shop_key, 'send', item_id, NULL,
         '{"orderItems":[{"orderItemId":' || to_json(item_id) || '}],"shipmentReference":null,'
         || '"transport":{"transporterCode":"DPD-NL","trackAndTrace":' || to_json(parcel_number) || '}}',
         row_number() OVER (PARTITION BY shop_key ORDER BY request_seq)
  FROM sends
)
SELECT shop_key, action, seq, CAST((seq - 1) // 100 AS INTEGER) AS batch_no, item_id, process_id, payload FROM actions"""


def _plain(text: str) -> str:
    return f"nullif(lower(regexp_replace({text}, '\\s', '', 'g')), '')"


PARCEL_RESCUE_SQL = "WITH " + _ASSIGNMENTS + "," + _ARRIVALS + """,
waiting AS (
  SELECT *, """ + _plain("zip") + " AS zip_text, " + _plain("coalesce(first_name, '') || surname") + """ AS name_text
  FROM open_items o ANTI JOIN assignments a ON a.shop_key = o.shop_key AND a.item_id = o.item_id
),
recipients AS (
  SELECT d.file_name, d.line_no, d.fields[list_position(h.names, 'recipient_name')] AS recipient_name
  FROM split_lines d JOIN heads h USING (file_name) WHERE d.line_no > 1
),
numbers AS (SELECT DISTINCT TRY_CAST(split_part(order_ref, '_', 1) AS BIGINT) AS order_id FROM order_headers),
lines AS (
  SELECT r.file_name, r.line_no, r.parcel_number, a.arrived_at, p.order_id, string_split(r.parcel_ref, '_')[2:] AS item_refs,
         """ + _plain("r.recipient_zip") + """ AS zip_text,
         CASE WHEN n.recipient_name NOT IN (""" + _NULL_TOKENS_SQL + ") THEN " + _plain("n.recipient_name") + """ END AS name_text,
         p.order_id IS NULL OR p.order_id NOT IN (SELECT order_id FROM numbers WHERE order_id IS NOT NULL) AS unknown_order
  FROM manifest_rows r JOIN arrivals a USING (file_name) JOIN recipients n USING (file_name, line_no)
  LEFT JOIN parcels p USING (file_name, line_no)
  WHERE r.parcel_number IS NOT NULL AND split_part(coalesce(r.parcel_ref, ''), '_', 1) <> 'RET'
),
pairs AS (
  SELECT w.shop_key, w.item_id, l.parcel_number, l.file_name, l.line_no, l.arrived_at, l.unknown_order,
         coalesce(l.order_id = w.order_id, false) OR coalesce(list_contains(l.item_refs, w.item_id), false) AS ref,
         coalesce(l.zip_text = w.zip_text, false) AS zip, coalesce(l.name_text = w.name_text, false) AS name
  FROM waiting w JOIN lines l
    ON l.order_id = w.order_id OR list_contains(l.item_refs, w.item_id) OR (l.zip_text = w.zip_text AND l.name_text = w.name_text)
),
matches AS (
  SELECT *, ref::INT + zip::INT + name::INT AS agreements FROM pairs
  WHERE (ref AND (zip OR name)) OR (zip AND name AND unknown_order)
)
SELECT shop_key, item_id, parcel_number, file_name, line_no, agreements FROM (
  SELECT *, row_number() OVER (
    PARTITION BY shop_key, item_id ORDER BY agreements DESC, arrived_at, file_name, line_no) AS rn
  FROM matches)
WHERE rn = 1"""

SHIPMENT_TIMELINE_SQL = "WITH " + _ASSIGNMENTS + "," + _ALL_IDS + "," + _ARRIVALS + """,
sent AS (
  SELECT a.* FROM acks_with_ids a SEMI JOIN open_items o ON o.shop_key = a.shop_key AND o.item_id = a.item_id
),
events AS (
  SELECT shop_key, item_id, 1 AS kind, 'placed' AS event, placed_at AS happened_at, order_ref AS detail FROM open_items
  UNION
  SELECT c.shop_key, c.item_id, 2, 'listed', a.arrived_at, c.parcel_number FROM candidates c JOIN arrivals a USING (file_name)
  UNION
  SELECT shop_key, item_id, 3, 'sent', sent_at, CAST(http_status AS VARCHAR) FROM sent
  UNION
  SELECT s.shop_key, s.item_id, 4, 'answered', r.polled_at, r.status
  FROM sent s JOIN (
    SELECT *, """ + _text_field("body", "status") + " AS status FROM status_responses WHERE " + _SUCCESS + """) r
    ON r.shop_key = s.shop_key AND r.process_status_id = TRY_CAST(s.process_id AS BIGINT)
)
SELECT shop_key, item_id, row_number() OVER (
         PARTITION BY shop_key, item_id
         ORDER BY happened_at ASC NULLS FIRST, kind, detail ASC NULLS FIRST) AS event_no, event, happened_at, detail
FROM events"""

OVERDUE_ANSWERS_SQL = "WITH " + _PROCESS_IDS + """,
finals AS (
  SELECT shop_key, process_status_id, min(polled_at) AS settled_at
  FROM (SELECT *, """ + _text_field("body", "status") + " AS status FROM status_responses WHERE " + _SUCCESS + """)
  WHERE status <> 'PENDING' GROUP BY 1, 2
)
SELECT p.shop_key, p.process_id, p.first_sent_at AS sent_at, p.first_sent_at + INTERVAL 4 HOUR AS due_at, f.settled_at
FROM poll_ids p LEFT JOIN finals f
  ON f.shop_key = p.shop_key AND f.process_status_id = TRY_CAST(p.process_id AS BIGINT)
WHERE (f.settled_at IS NULL OR f.settled_at > p.first_sent_at + INTERVAL 4 HOUR)
  AND (SELECT max(polled_at) FROM status_responses) > p.first_sent_at + INTERVAL 4 HOUR"""

_ITEM_ORDERS = """
item_orders AS (
  SELECT DISTINCT item_id, TRY_CAST(split_part(order_ref, '_', 1) AS BIGINT) AS order_id FROM order_items
  WHERE regexp_full_match(split_part(order_ref, '_', 1), '[+-]?[0-9]+')
)"""

CONFIRMATION_AUDIT_SQL = "WITH " + _PARCELS + "," + _ALL_IDS + "," + _ITEM_ORDERS + """,
sent AS (
  SELECT shop_key, item_id, parcel_number, min(sent_at) AS first_sent_at FROM acks_with_ids
  WHERE http_status BETWEEN 200 AND 299 AND process_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CASE
    WHEN parcel_number IS NULL THEN 'no_number'
    WHEN parcel_number NOT IN (SELECT parcel_number FROM manifest_rows WHERE parcel_number IS NOT NULL) THEN 'unlisted'
    WHEN EXISTS (SELECT 1 FROM parcels p JOIN item_orders o ON o.order_id = p.order_id
                 WHERE p.parcel_number = s.parcel_number AND o.item_id = s.item_id) THEN 'right'
    WHEN parcel_number NOT IN (SELECT parcel_number FROM parcels WHERE parcel_number IS NOT NULL) THEN 'unreadable'
    ELSE 'other_order' END AS verdict
FROM sent s"""

PARCEL_KNOWN_AT_SEND_SQL = "WITH " + _PARCELS + "," + _ALL_IDS + "," + _ITEM_ORDERS + "," + _ARRIVALS + """,
listings AS (
  SELECT * FROM (
    SELECT order_id, parcel_number, arrived_at, file_name, line_no,
           row_number() OVER (PARTITION BY order_id, parcel_number ORDER BY arrived_at, file_name, line_no) AS rn
    FROM parcels JOIN arrivals USING (file_name) WHERE parcel_number IS NOT NULL)
  WHERE rn = 1
),
sends AS (SELECT DISTINCT shop_key, item_id, parcel_number, sent_at FROM acks_with_ids WHERE item_id IS NOT NULL),
known AS (
  SELECT s.*, l.parcel_number AS listed_number, l.arrived_at AS listed_at,
         bool_or(l.parcel_number = s.parcel_number) OVER (PARTITION BY s.shop_key, s.item_id, s.parcel_number, s.sent_at) AS has_number,
         row_number() OVER (PARTITION BY s.shop_key, s.item_id, s.parcel_number, s.sent_at
                            ORDER BY l.arrived_at DESC, l.file_name DESC, l.line_no DESC) AS rn
  FROM sends s LEFT JOIN (SELECT * FROM item_orders JOIN listings USING (order_id)) l
    ON l.item_id = s.item_id AND l.arrived_at <= s.sent_at
)
SELECT shop_key, item_id, parcel_number, sent_at, listed_number, listed_at,
       CASE WHEN listed_number IS NULL THEN 'none_listed' WHEN listed_number = parcel_number THEN 'latest'
            WHEN has_number THEN 'earlier' ELSE 'not_listed' END AS verdict
FROM known WHERE rn = 1"""

SHIPPING_SURVIVAL_SQL = UNMATCHED_OPEN_ITEMS_SQL.replace("\nSELECT shop_key", ",\nbacklog AS (SELECT shop_key", 1) + ")," + _ARRIVALS + """,
items AS (
  SELECT shop_key, greatest(0, ceil(epoch_us(arrived_at - placed_at) / 86400e6)) AS day, 1 AS ships
  FROM assignments JOIN arrivals USING (file_name) WHERE placed_at IS NOT NULL
  UNION ALL
  SELECT shop_key, floor(epoch_us((SELECT max(arrived_at) FROM manifest_lines) - placed_at) / 86400e6), 0
  FROM backlog WHERE placed_at <= (SELECT max(arrived_at) FROM manifest_lines)
),
days AS (
  SELECT d.shop_key, d.day, (SELECT count(*) FROM items i WHERE i.shop_key = d.shop_key AND i.day = d.day AND i.ships = 1) AS shipped,
         (SELECT count(*) FROM items i WHERE i.shop_key = d.shop_key AND i.day >= d.day) AS at_risk
  FROM (SELECT DISTINCT shop_key, day FROM items WHERE ships = 1) d
)
SELECT shop_key, CAST(day AS INTEGER) AS day, shipped, at_risk,
       1 - product(1 - shipped / at_risk) OVER (PARTITION BY shop_key ORDER BY day) AS shipped_share
FROM days"""

REEXPORTED_FILES_SQL = "WITH " + _PARCELS + """,
held AS (SELECT DISTINCT file_name, parcel_number, parcel_ref, recipient_zip FROM manifest_rows WHERE parcel_number IS NOT NULL),
sizes AS (SELECT file_name, count(*) AS parcels FROM held GROUP BY 1)
SELECT a.file_name, b.file_name AS in_file, any_value(s.parcels) AS parcels, count(*) AS shared,
       count(*) / any_value(s.parcels) AS share
FROM held a
JOIN held b ON a.parcel_number = b.parcel_number AND a.parcel_ref IS NOT DISTINCT FROM b.parcel_ref
  AND a.recipient_zip IS NOT DISTINCT FROM b.recipient_zip AND a.file_name <> b.file_name
JOIN sizes s ON s.file_name = a.file_name
GROUP BY 1, 2 HAVING count(*) / any_value(s.parcels) >= 0.8"""

FOLLOWUP_SQL = {
    "recovery_run": RECOVERY_RUN_SQL,
    "parcel_rescue": PARCEL_RESCUE_SQL,
    "shipment_timeline": SHIPMENT_TIMELINE_SQL,
    "confirmation_audit": CONFIRMATION_AUDIT_SQL,
    "parcel_known_at_send": PARCEL_KNOWN_AT_SEND_SQL,
    "shipping_survival": SHIPPING_SURVIVAL_SQL,
    "reexported_files": REEXPORTED_FILES_SQL,
    "overdue_answers_stream": OVERDUE_ANSWERS_SQL,
}
