"""Reference SQL for the warehouse queries, in the DuckDB dialect.

The SQL reads the stored tables registered as views under their own names
(``bronze_orders``, ``quarantine``, ``pipeline_runs``, ...). It restates each
query's result from the tables with DuckDB's JSON functions and window
functions, independently of the Spark plans, and the tests compare the two.
Shared steps (validating one log, the current state of one entity, the
customer history, the two facts) are written once as CTE text and reused.
"""

from __future__ import annotations

from strata.spec import ENTITIES, ORDER_STATUSES, PAYMENT_METHODS, Entity

INT_TYPES = "('UBIGINT', 'BIGINT')"
ISO_INSTANT = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
               r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?")
HAS_OFFSET = r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$"
NUMERIC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
EMAIL = r"[^@\s]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"

ERRORS = {
    "missing": "'Field required'",
    "null_not_allowed": "'Input should not be null'",
    "invalid_value": "'Input has the wrong type or is out of range'",
    "invalid_email": "'value is not a valid email address'",
}


def _typed(kind: str, t: str, s: str) -> str:
    if kind == "int":
        d = f"TRY_CAST({s} AS DOUBLE)"
        return (f"CASE WHEN {t} IN {INT_TYPES} THEN TRY_CAST({s} AS INTEGER) "
                f"WHEN {t} = 'DOUBLE' AND isfinite({d}) AND {d} = floor({d}) "
                f"AND {d} BETWEEN -2147483648 AND 2147483647 THEN CAST({d} AS INTEGER) "
                f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END")
    if kind in ("text", "email", "enum"):
        return f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    if kind == "decimal":
        wide = (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{NUMERIC}') "
                f"THEN TRY_CAST({s} AS DECIMAL(38,12)) "
                f"WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(TRY_CAST({s} AS DOUBLE)) "
                f"THEN TRY_CAST({s} AS DECIMAL(38,12)) END")
        return f"CASE WHEN abs({wide}) < 100000000 THEN TRY_CAST({wide} AS DECIMAL(10,2)) END"
    if kind == "timestamp":
        return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{ISO_INSTANT}') THEN "
                f"TRY_CAST(CASE WHEN regexp_matches({s}, '{HAS_OFFSET}') THEN {s} ELSE {s} || 'Z' END "
                f"AS TIMESTAMPTZ) END")
    if kind == "date":
        return (f"CASE WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST({s} AS DATE) END")
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN {s} = 'true' END"
    raise ValueError(kind)


def _struct(loc: str, code: str) -> str:
    return f"{{'loc': '{loc}', 'type': '{code}', 'msg': {ERRORS[code]}}}"


def parsed_cte(e: Entity) -> str:
    """``<entity>_parsed``: every landed row with its error list and typed columns."""
    shape = []
    for f in e.fields:
        path = f"'$.\"{f.name}\"'"
        shape.append(f"CASE WHEN is_obj THEN json_type(payload, {path}) END AS t_{f.name}")
        shape.append(f"CASE WHEN is_obj THEN json_extract_string(payload, {path}) END AS s_{f.name}")
    typed = [f"{_typed(f.kind, 't_' + f.name, 's_' + f.name)} AS v_{f.name}" for f in e.fields]
    valid = []
    errors = []
    for f in e.fields:
        ok = f"v_{f.name} IS NOT NULL"
        if f.kind == "email":
            ok += f" AND regexp_full_match(v_{f.name}, '{EMAIL}')"
        if f.kind == "enum":
            ok += " AND v_{0} IN ({1})".format(f.name, ", ".join(f"'{c}'" for c in f.choices))
        if f.minimum is not None:
            ok += f" AND v_{f.name} >= {f.minimum}"
        valid.append(f"coalesce({ok}, false) AS ok_{f.name}")
        wrong = _struct(f.name, "invalid_value")
        if f.kind == "email":
            wrong = f"CASE WHEN t_{f.name} = 'VARCHAR' THEN {_struct(f.name, 'invalid_email')} ELSE {wrong} END"
        null_case = "NULL" if f.nullable else _struct(f.name, "null_not_allowed")
        errors.append(f"CASE WHEN t_{f.name} IS NULL THEN {_struct(f.name, 'missing')} "
                      f"WHEN t_{f.name} = 'NULL' THEN {null_case} "
                      f"WHEN NOT ok_{f.name} THEN {wrong} END")
    error_list = "list_filter([" + ", ".join(errors) + "], lambda x: x IS NOT NULL)"
    not_object = "[{'loc': 'payload', 'type': 'not_an_object', 'msg': 'Payload is not a JSON object'}]"
    cols = ", ".join(f"CASE WHEN ok_{f.name} THEN v_{f.name} END AS {f.column}" for f in e.fields)
    return f"""{e.name}_obj AS (
    SELECT ingestion_id, ingested_at, payload,
           coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS is_obj
    FROM bronze_{e.name}
), {e.name}_shape AS (
    SELECT *, {", ".join(shape)} FROM {e.name}_obj
), {e.name}_typed AS (
    SELECT *, {", ".join(typed)} FROM {e.name}_shape
), {e.name}_checked AS (
    SELECT *, {", ".join(valid)} FROM {e.name}_typed
), {e.name}_parsed AS (
    SELECT ingestion_id, ingested_at, payload,
           CASE WHEN is_obj AND t_id IS NOT NULL AND t_id <> 'NULL' THEN s_id END AS resource_pk,
           CASE WHEN is_obj THEN {error_list} ELSE {not_object} END AS errors,
           {cols}
    FROM {e.name}_checked
)"""


def rejects_select(e: Entity) -> str:
    return f"""SELECT ingestion_id, resource_pk,
       list_sort(list_transform(errors, lambda x: x.loc)) AS error_fields, errors
FROM {e.name}_parsed WHERE len(errors) > 0"""


def candidates_cte(e: Entity) -> str:
    """``<entity>_candidates``: valid, unquarantined versions (needs ``<entity>_parsed``)."""
    cols = ", ".join(e.typed_columns)
    return f"""{e.name}_candidates AS (
    SELECT ingestion_id AS bronze_ingestion_id, ingested_at, {cols}
    FROM {e.name}_parsed p
    WHERE len(errors) = 0
      AND NOT EXISTS (SELECT 1 FROM quarantine q
                      WHERE q.bronze_table = '{e.name}' AND q.ingestion_id = p.ingestion_id)
)"""


def silver_cte(e: Entity, source: str | None = None, name: str | None = None) -> str:
    """``silver_<entity>``: the latest candidate per key."""
    cols = ", ".join(e.typed_columns)
    return f"""{name or 'silver_' + e.name} AS (
    SELECT bronze_ingestion_id, {cols} FROM (
        SELECT *, row_number() OVER (PARTITION BY {e.key}
                                     ORDER BY updated_at DESC, bronze_ingestion_id DESC) AS rn
        FROM {source or e.name + '_candidates'}) WHERE rn = 1
)"""


def silver_ctes(*names: str) -> str:
    parts = []
    for n in names:
        e = ENTITIES[n]
        parts += [parsed_cte(e), candidates_cte(e), silver_cte(e)]
    return ",\n".join(parts)


HISTORY_CTE = """customer_landing AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, ingested_at
                                     ORDER BY updated_at DESC, bronze_ingestion_id DESC) AS rn
        FROM customers_candidates) WHERE rn = 1
), customer_opened AS (
    SELECT *, max(updated_at) OVER (PARTITION BY customer_id ORDER BY ingested_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM customer_landing
), customer_history AS (
    SELECT customer_id, email, first_name, last_name, country, city, is_active, signup_date,
           created_at, updated_at, updated_at AS valid_from,
           lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to
    FROM customer_opened WHERE prior IS NULL OR updated_at > prior
)"""


def _sk(col: str) -> str:
    return f"md5(CAST({col} AS VARCHAR))"


VERSION_SK = "md5(CAST(customer_id AS VARCHAR) || '-' || CAST(epoch_us(valid_from) AS VARCHAR))"


def _date_sk(ts: str) -> str:
    d = f"CAST(timezone('UTC', {ts}) AS DATE)"
    return (f"CASE WHEN {d} >= DATE '2000-01-01' AND {d} < DATE '2100-01-01' "
            f"THEN CAST(strftime({d}, '%Y%m%d') AS INTEGER) END")


DIM_CUSTOMER_CTE = f"""dim_customer AS (
    SELECT {VERSION_SK} AS customer_sk, customer_id, email, first_name, last_name, country, city,
           is_active, signup_date, valid_to IS NULL AS is_current, valid_from,
           coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to
    FROM customer_history
    UNION ALL
    SELECT '-1', -1, 'unknown', 'unknown', 'unknown', 'unknown', NULL, false, DATE '1900-01-01', true,
           TIMESTAMPTZ '1900-01-01 00:00:00+00', TIMESTAMPTZ '9999-12-31 00:00:00+00'
)"""

DIM_PRODUCT_CTE = f"""dim_product AS (
    SELECT {_sk('product_id')} AS product_sk, product_id, sku, product_name, category, price
    FROM silver_products
    UNION ALL
    SELECT '-1', -1, 'unknown', 'unknown', 'unknown', CAST(0 AS DECIMAL(10,2))
)"""

FCT_ORDERS_CTE = f"""fct_orders AS (
    SELECT {_sk('o.order_id')} AS order_sk, o.order_id,
           coalesce(c.customer_sk, '-1') AS customer_sk, o.status, o.payment_method, o.order_date,
           {_date_sk('o.order_date')} AS order_date_sk,
           s.carrier, s.shipped_at, {_date_sk('s.shipped_at')} AS shipped_at_sk,
           s.delivered_at, {_date_sk('s.delivered_at')} AS delivered_at_sk, o.updated_at
    FROM silver_orders o
    LEFT JOIN dim_customer c
      ON o.customer_id = c.customer_id AND o.order_date >= c.valid_from AND o.order_date < c.valid_to
         AND c.customer_sk <> '-1'
    LEFT JOIN silver_shipments s ON o.order_id = s.order_id
)"""

FCT_ORDER_ITEMS_CTE = f"""fct_order_items AS (
    SELECT {_sk('i.order_item_id')} AS order_item_sk, i.order_item_id, i.order_id,
           coalesce(c.customer_sk, '-1') AS customer_sk,
           CASE WHEN p.product_id IS NULL THEN '-1' ELSE {_sk('p.product_id')} END AS product_sk,
           i.quantity, i.unit_price, {_date_sk('o.order_date')} AS order_date_sk
    FROM silver_order_items i
    JOIN silver_orders o ON i.order_id = o.order_id
    LEFT JOIN dim_customer c
      ON o.customer_id = c.customer_id AND o.order_date >= c.valid_from AND o.order_date < c.valid_to
         AND c.customer_sk <> '-1'
    LEFT JOIN silver_products p ON i.product_id = p.product_id
)"""

COUNTED_CTE = """counted AS (
    SELECT f.* FROM fct_order_items f
    WHERE f.order_id IN (SELECT order_id FROM silver_orders WHERE status NOT IN ('cancelled', 'returned'))
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


GOLD_BASE = (silver_ctes("customers", "products", "orders", "order_items", "shipments"), HISTORY_CTE,
             DIM_CUSTOMER_CTE, DIM_PRODUCT_CTE, FCT_ORDERS_CTE, FCT_ORDER_ITEMS_CTE)
REVENUE_BASE = GOLD_BASE + (COUNTED_CTE,)


def _validate_sql(name: str) -> str:
    e = ENTITIES[name]
    return _with(parsed_cte(e)) + rejects_select(e)


def _silver_sql(name: str) -> str:
    return _with(silver_ctes(name)) + f"SELECT * FROM silver_{name}"


SQL: dict[str, str] = {}
for _n in ENTITIES:
    SQL[f"validate_{_n}"] = _validate_sql(_n)
    SQL[f"silver_{_n}"] = _silver_sql(_n)

SQL["validate_records"] = _with(*[parsed_cte(ENTITIES[n]) for n in ENTITIES]) + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS bronze_table, * FROM ({rejects_select(ENTITIES[n])})" for n in ENTITIES)

SQL["exclude_quarantined"] = """SELECT * FROM bronze_orders b
WHERE NOT EXISTS (SELECT 1 FROM quarantine q WHERE q.bronze_table = 'orders' AND q.ingestion_id = b.ingestion_id)"""

SQL["typed_projection"] = _with(parsed_cte(ENTITIES["orders"])) + """SELECT ingestion_id AS bronze_ingestion_id,
       order_id, customer_id, status, payment_method, order_date, created_at, updated_at
FROM orders_parsed WHERE len(errors) = 0"""

SQL["latest_per_key"] = _with(parsed_cte(ENTITIES["order_items"]), """order_items_valid AS (
    SELECT ingestion_id AS bronze_ingestion_id, ingested_at, order_item_id, order_id, product_id, quantity,
           unit_price, created_at, updated_at
    FROM order_items_parsed WHERE len(errors) = 0
)""", silver_cte(ENTITIES["order_items"], source="order_items_valid")) + "SELECT * FROM silver_order_items"

_SPLIT = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"
_ORDERS = ENTITIES["orders"]
_SPLIT_CTES = (parsed_cte(_ORDERS), candidates_cte(_ORDERS),
               f"before_split AS (SELECT * FROM orders_candidates WHERE ingested_at < {_SPLIT})",
               f"after_split AS (SELECT * FROM orders_candidates WHERE ingested_at >= {_SPLIT})",
               silver_cte(_ORDERS, source="before_split", name="target"),
               silver_cte(_ORDERS, source="after_split", name="incoming"),
               """changes AS (
    SELECT i.* FROM incoming i LEFT JOIN target t ON i.order_id = t.order_id
    WHERE t.order_id IS NULL OR i.updated_at > t.updated_at
       OR (i.updated_at = t.updated_at AND i.bronze_ingestion_id > t.bronze_ingestion_id)
)""")

SQL["silver_increment"] = _with(parsed_cte(_ORDERS), candidates_cte(_ORDERS),
                                f"before_split AS (SELECT * FROM orders_candidates WHERE ingested_at < {_SPLIT})",
                                silver_cte(_ORDERS, source="before_split", name="target")) + \
    "SELECT * FROM bronze_orders WHERE ingestion_id > (SELECT coalesce(max(bronze_ingestion_id), 0) FROM target)"
SQL["newer_than_target"] = _with(*_SPLIT_CTES) + "SELECT * FROM changes"
SQL["merge_upsert"] = _with(*_SPLIT_CTES) + """SELECT * FROM target WHERE order_id NOT IN (SELECT order_id FROM changes)
UNION ALL SELECT * FROM changes"""

_HISTORY_ONLY = (parsed_cte(ENTITIES["customers"]), candidates_cte(ENTITIES["customers"]), HISTORY_CTE)
SQL["customer_snapshot"] = _with(*_HISTORY_ONLY) + "SELECT * FROM customer_history"
SQL["surrogate_key"] = _with(*_HISTORY_ONLY) + f"SELECT customer_id, valid_from, {VERSION_SK} AS customer_sk FROM customer_history"
SQL["dim_customer"] = _with(*_HISTORY_ONLY, DIM_CUSTOMER_CTE) + "SELECT * FROM dim_customer"
SQL["customer_change_history"] = _with(*_HISTORY_ONLY) + """SELECT customer_id, valid_from, previous_valid_from,
       list_filter(['city', 'country', 'email', 'first_name', 'is_active', 'last_name', 'signup_date'],
                   lambda x: (x = 'city' AND city IS DISTINCT FROM p_city) OR (x = 'country' AND country IS DISTINCT FROM p_country)
                     OR (x = 'email' AND email IS DISTINCT FROM p_email) OR (x = 'first_name' AND first_name IS DISTINCT FROM p_first_name)
                     OR (x = 'is_active' AND is_active IS DISTINCT FROM p_is_active) OR (x = 'last_name' AND last_name IS DISTINCT FROM p_last_name)
                     OR (x = 'signup_date' AND signup_date IS DISTINCT FROM p_signup_date)) AS changed_columns
FROM (SELECT *, lag(valid_from) OVER w AS previous_valid_from, lag(city) OVER w AS p_city, lag(country) OVER w AS p_country,
             lag(email) OVER w AS p_email, lag(first_name) OVER w AS p_first_name, lag(is_active) OVER w AS p_is_active,
             lag(last_name) OVER w AS p_last_name, lag(signup_date) OVER w AS p_signup_date
      FROM customer_history WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
WHERE previous_valid_from IS NOT NULL"""

SQL["point_in_time_join"] = _with(silver_ctes("orders"), *_HISTORY_ONLY) + """SELECT o.order_id, o.customer_id, o.order_date,
       h.valid_from AS version_valid_from
FROM silver_orders o LEFT JOIN customer_history h
  ON o.customer_id = h.customer_id AND o.order_date >= h.valid_from AND (h.valid_to IS NULL OR o.order_date < h.valid_to)"""

SQL["with_unknown_member"] = _with(silver_ctes("products")) + """SELECT product_id, sku, product_name, category, price FROM silver_products
UNION ALL SELECT -1, 'unknown', 'unknown', 'unknown', CAST(0 AS DECIMAL(10,2))"""
SQL["dim_product"] = _with(silver_ctes("products"), DIM_PRODUCT_CTE) + "SELECT * FROM dim_product"
SQL["date_key_lookup"] = _with(silver_ctes("shipments")) + \
    f"SELECT shipment_id, {_date_sk('shipped_at')} AS shipped_at_sk, {_date_sk('delivered_at')} AS delivered_at_sk FROM silver_shipments"
SQL["dimension_lookup"] = _with(silver_ctes("order_items", "products")) + f"""SELECT i.order_item_id, i.product_id,
       CASE WHEN p.product_id IS NULL THEN '-1' ELSE {_sk('p.product_id')} END AS product_sk
FROM silver_order_items i LEFT JOIN silver_products p ON i.product_id = p.product_id"""
SQL["fct_orders"] = _with(*GOLD_BASE) + "SELECT * FROM fct_orders"
SQL["fct_order_items"] = _with(*GOLD_BASE) + "SELECT * FROM fct_order_items"
SQL["dim_date"] = """SELECT d AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(month(d) AS INTEGER) AS month_number, CAST(quarter(d) AS INTEGER) AS calendar_quarter,
       CAST(year(d) AS INTEGER) AS calendar_year, isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2000-01-01', DATE '2100-01-01', INTERVAL 1 DAY))"""

SQL["revenue_by_country"] = _with(*REVENUE_BASE) + """SELECT country, CAST(revenue AS DECIMAL(38,2)) AS revenue, orders,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT coalesce(d.country, 'unknown') AS country, sum(l.quantity * l.unit_price) AS revenue,
             count(DISTINCT l.order_id) AS orders
      FROM counted l LEFT JOIN dim_customer d ON l.customer_sk = d.customer_sk GROUP BY 1)"""
SQL["daily_revenue"] = _with(*REVENUE_BASE) + """SELECT order_date_sk AS date_sk, strptime(CAST(order_date_sk AS VARCHAR), '%Y%m%d')::DATE AS full_date,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,2)) AS revenue, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM counted WHERE order_date_sk IS NOT NULL GROUP BY 1"""
SQL["top_products"] = _with(*REVENUE_BASE) + """SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, category, revenue, units
FROM (SELECT p.product_id, p.product_name, p.category, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(l.quantity) AS BIGINT) AS units
      FROM counted l JOIN dim_product p ON l.product_sk = p.product_sk
      WHERE l.product_sk <> '-1' GROUP BY 1, 2, 3)
ORDER BY revenue DESC, product_id LIMIT 10"""
SQL["category_performance"] = _with(*REVENUE_BASE) + """SELECT category, revenue, units, orders,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM (SELECT coalesce(p.category, 'unknown') AS category, CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(l.quantity) AS BIGINT) AS units, count(DISTINCT l.order_id) AS orders
      FROM counted l LEFT JOIN dim_product p ON l.product_sk = p.product_sk GROUP BY 1)"""
SQL["revenue_period_comparison"] = _with(*REVENUE_BASE, """monthly AS (
    SELECT date_trunc('month', strptime(CAST(order_date_sk AS VARCHAR), '%Y%m%d'))::DATE AS month,
           sum(quantity * unit_price) AS revenue
    FROM counted WHERE order_date_sk IS NOT NULL GROUP BY 1
), months AS (
    SELECT CAST(range AS DATE) AS month
    FROM range((SELECT min(month) FROM monthly), (SELECT max(month) FROM monthly) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)
), filled AS (
    SELECT m.month, CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS revenue FROM months m LEFT JOIN monthly r USING (month)
)""") + """SELECT month, revenue, prev_month_revenue, prev_year_revenue,
       CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
            ELSE CAST((revenue - prev_month_revenue) / prev_month_revenue AS DOUBLE) END AS mom_change,
       CASE WHEN prev_year_revenue IS NULL OR prev_year_revenue = 0 THEN NULL
            ELSE CAST((revenue - prev_year_revenue) / prev_year_revenue AS DOUBLE) END AS yoy_change
FROM (SELECT month, revenue, lag(revenue, 1) OVER (ORDER BY month) AS prev_month_revenue,
             lag(revenue, 12) OVER (ORDER BY month) AS prev_year_revenue FROM filled)"""
SQL["orders_per_day"] = _with(*GOLD_BASE) + """SELECT order_date_sk AS date_sk, strptime(CAST(order_date_sk AS VARCHAR), '%Y%m%d')::DATE AS full_date,
       count(DISTINCT order_id) AS orders
FROM fct_orders WHERE order_date_sk IS NOT NULL GROUP BY 1"""
SQL["pending_orders"] = _with(silver_ctes("orders")) + """SELECT status, count(DISTINCT order_id) AS orders, status = 'processing' AS is_pending
FROM silver_orders GROUP BY status"""
SQL["delayed_shipments"] = _with(silver_ctes("shipments")) + """SELECT shipment_id, order_id, carrier, shipped_at, delivered_at, delivered_at IS NOT NULL AS delivered,
       (epoch_us(coalesce(delivered_at, TIMESTAMPTZ '2027-01-01 00:00:00+00')) - epoch_us(shipped_at)) / 3600000000.0 AS transit_hours
FROM silver_shipments
WHERE shipped_at IS NOT NULL AND coalesce(delivered_at, TIMESTAMPTZ '2027-01-01 00:00:00+00') > shipped_at + INTERVAL 7 DAY"""
SQL["order_status_lookup"] = _with(silver_ctes("orders", "shipments")) + """SELECT o.order_id, o.status, o.payment_method, o.order_date, s.shipment_id, s.carrier, s.shipped_at,
       s.delivered_at, s.shipped_at IS NOT NULL AS is_shipped, o.updated_at
FROM silver_orders o LEFT JOIN silver_shipments s ON o.order_id = s.order_id WHERE o.customer_id = 3"""
SQL["customer_country_at_order"] = _with(silver_ctes("orders", "customers"), HISTORY_CTE) + """SELECT o.order_id, o.customer_id, o.order_date, coalesce(h.country, 'unknown') AS country_at_order,
       c.country AS current_country,
       coalesce(h.country IS NOT NULL AND c.country IS NOT NULL AND h.country <> c.country, false) AS moved
FROM silver_orders o
LEFT JOIN customer_history h
  ON o.customer_id = h.customer_id AND o.order_date >= h.valid_from AND (h.valid_to IS NULL OR o.order_date < h.valid_to)
LEFT JOIN silver_customers c ON o.customer_id = c.customer_id"""

# Pipeline health, evaluated at 2027-01-01T00:00:00Z.
_AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
SQL["open_quarantine_count"] = """SELECT count(*) FILTER (WHERE status = 'open') AS open_count,
       count(*) FILTER (WHERE status = 'open') >= 100 AS fired FROM quarantine"""
SQL["oldest_quarantine_age"] = f"""SELECT coalesce((epoch_us({_AS_OF}) - epoch_us(min(quarantined_at) FILTER (WHERE status = 'open'))) / 3600000000.0, 0.0) AS age_hours,
       coalesce((epoch_us({_AS_OF}) - epoch_us(min(quarantined_at) FILTER (WHERE status = 'open'))) / 3600000000.0, 0.0) >= 168 AS fired
FROM quarantine"""
SQL["stuck_runs"] = f"""SELECT count(*) FILTER (WHERE finished_at IS NULL AND started_at < {_AS_OF} - INTERVAL 15 MINUTE) AS stuck_count,
       count(*) FILTER (WHERE finished_at IS NULL AND started_at < {_AS_OF} - INTERVAL 15 MINUTE) > 0 AS fired
FROM pipeline_runs"""
SQL["zero_row_streak"] = """SELECT source_system, resource,
       coalesce(min(rn) FILTER (WHERE coalesce(rows_extracted, 1) <> 0) - 1, count(*)) AS streak,
       coalesce(min(rn) FILTER (WHERE coalesce(rows_extracted, 1) <> 0) - 1, count(*)) >= 3 AS fired
FROM (SELECT *, row_number() OVER (PARTITION BY source_system, resource
                                   ORDER BY finished_at DESC, run_id DESC, try_number DESC) AS rn
      FROM pipeline_runs WHERE stage = 'ingestion' AND status = 'success')
GROUP BY source_system, resource"""
SQL["rejection_rate"] = """SELECT source_system, resource, CAST(rows_inspected AS BIGINT) AS rows_inspected,
       CAST(rows_rejected AS BIGINT) AS rows_rejected,
       CASE WHEN rows_inspected > 0 THEN rows_rejected * 100.0 / rows_inspected END AS rate,
       coalesce(CASE WHEN rows_inspected > 0 THEN rows_rejected * 100.0 / rows_inspected END >= 5, false) AS fired
FROM (SELECT *, row_number() OVER (PARTITION BY source_system, resource
                                   ORDER BY finished_at DESC, run_id DESC, try_number DESC) AS rn
      FROM pipeline_runs WHERE stage = 'validation' AND status = 'success') WHERE rn = 1"""
SQL["run_log"] = """SELECT f.run_id, f.task_id, f.dag_id, f.stage, f.source_system, f.resource, a.attempts,
       f.status AS final_status, a.started_at, f.finished_at,
       CAST(f.rows_extracted AS BIGINT) AS rows_extracted, CAST(f.rows_loaded AS BIGINT) AS rows_loaded,
       CAST(f.rows_inspected AS BIGINT) AS rows_inspected, CAST(f.rows_rejected AS BIGINT) AS rows_rejected,
       f.error_message
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, task_id ORDER BY try_number DESC) AS rn FROM pipeline_runs) f
JOIN (SELECT run_id, task_id, CAST(count(DISTINCT try_number) AS INTEGER) AS attempts, min(started_at) AS started_at
      FROM pipeline_runs GROUP BY run_id, task_id) a USING (run_id, task_id)
WHERE f.rn = 1"""

# Sources and landing logs.
SQL["extract_full"] = "SELECT * FROM src_customers"
SQL["extract_incremental"] = "SELECT * FROM src_products WHERE updated_at > TIMESTAMPTZ '2026-06-01 00:00:00+00'"
SQL["read_bronze_since"] = "SELECT * FROM bronze_order_items WHERE ingestion_id > 0"
_HWM_TS = (f"CASE WHEN regexp_full_match(json_extract_string(payload, '$.updated_at'), '{ISO_INSTANT}') THEN "
           f"TRY_CAST(CASE WHEN regexp_matches(json_extract_string(payload, '$.updated_at'), '{HAS_OFFSET}') "
           "THEN json_extract_string(payload, '$.updated_at') ELSE json_extract_string(payload, '$.updated_at') || 'Z' END "
           "AS TIMESTAMPTZ) END")
SQL["high_water_marks"] = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS resource, max({_HWM_TS}) AS landed_through, max(ingestion_id) AS last_ingestion_id, "
    f"count(*) AS landed_rows FROM bronze_{n}" for n in ENTITIES)

del _n

# Quality checks over the silver and gold tables built as above.
_GOLD_COLUMNS = {
    "dim_customer": ["customer_sk", "customer_id", "email", "first_name", "last_name", "country", "city", "is_active",
                     "signup_date", "is_current", "valid_from", "valid_to"],
    "dim_product": ["product_sk", "product_id", "sku", "product_name", "category", "price"],
    "dim_date": ["full_date", "date_sk", "day_of_month", "day_of_week", "month_number", "calendar_quarter",
                 "calendar_year", "is_weekend"],
    "fct_orders": ["order_sk", "order_id", "customer_sk", "status", "payment_method", "order_date", "order_date_sk",
                   "carrier", "shipped_at", "shipped_at_sk", "delivered_at", "delivered_at_sk", "updated_at"],
    "fct_order_items": ["order_item_sk", "order_item_id", "order_id", "customer_sk", "product_sk", "quantity",
                        "unit_price", "order_date_sk"],
}
_NULLABLE = {"silver_customers": {"city"}, "dim_customer": {"city"}, "silver_shipments": {"shipped_at", "delivered_at"},
             "fct_orders": {"carrier", "shipped_at", "shipped_at_sk", "delivered_at", "delivered_at_sk"}}
_DIM_DATE_CTE = "dim_date AS (" + SQL["dim_date"] + ")"
_ALL_TABLES = {**{f"silver_{n}": ["bronze_ingestion_id"] + ENTITIES[n].typed_columns for n in ENTITIES},
               **_GOLD_COLUMNS}
_QUALITY_BASE = GOLD_BASE + (_DIM_DATE_CTE,)

_not_null_parts = []
for _t, _cols in _ALL_TABLES.items():
    for _c in _cols:
        if _c not in _NULLABLE.get(_t, set()):
            _not_null_parts.append(f"SELECT '{_t}' AS table_name, '{_c}' AS column_name, "
                                   f"count(*) FILTER (WHERE {_c} IS NULL) AS failures FROM {_t}")
NOT_NULL_SELECT = "\nUNION ALL\n".join(_not_null_parts)
SQL["check_not_null"] = _with(*_QUALITY_BASE) + NOT_NULL_SELECT


def _unique(table: str, cols: list[str], where: str = "TRUE") -> str:
    c = ", ".join(cols)
    present = " AND ".join(f"{x} IS NOT NULL" for x in cols)
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS column_names, count(*) AS failures FROM "
            f"(SELECT {c} FROM {table} WHERE {where} AND {present} GROUP BY {c} HAVING count(*) > 1)")


_UNIQUE_CHECKS = [(f"silver_{n}", [ENTITIES[n].key], "TRUE") for n in ENTITIES] + [
    ("dim_customer", ["customer_sk"], "TRUE"), ("dim_customer", ["customer_id"], "is_current"),
    ("dim_product", ["product_sk"], "TRUE"), ("dim_date", ["date_sk"], "TRUE"), ("fct_orders", ["order_sk"], "TRUE"),
    ("fct_order_items", ["order_item_sk"], "TRUE"), ("quarantine", ["bronze_table", "ingestion_id"], "TRUE"),
    ("src_customers", ["email"], "TRUE"), ("src_products", ["sku"], "TRUE")]
UNIQUE_SELECT = "\nUNION ALL\n".join(_unique(t, c, w) for t, c, w in _UNIQUE_CHECKS)
SQL["check_unique"] = _with(*_QUALITY_BASE) + UNIQUE_SELECT

_RELATIONS = [("fct_orders", "customer_sk", "dim_customer", "customer_sk"),
              ("fct_order_items", "customer_sk", "dim_customer", "customer_sk"),
              ("fct_order_items", "product_sk", "dim_product", "product_sk"),
              ("fct_order_items", "order_id", "fct_orders", "order_id"),
              ("fct_orders", "order_date_sk", "dim_date", "date_sk"),
              ("fct_orders", "shipped_at_sk", "dim_date", "date_sk"),
              ("fct_orders", "delivered_at_sk", "dim_date", "date_sk"),
              ("fct_order_items", "order_date_sk", "dim_date", "date_sk"),
              ("src_orders", "customer_id", "src_customers", "id"),
              ("src_order_items", "order_id", "src_orders", "id"),
              ("src_shipments", "order_id", "src_orders", "id"),
              ("src_order_items", "product_id", "src_products", "id")]
RELATIONSHIP_SELECT = "\nUNION ALL\n".join(
    f"SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS failures FROM {c} "
    f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
    for c, cc, p, pc in _RELATIONS)
SQL["check_relationships"] = _with(*_QUALITY_BASE) + RELATIONSHIP_SELECT

_CONSTRAINTS = [
    ("silver_orders", "status_allowed", "status IN ({})".format(", ".join(f"'{s}'" for s in ORDER_STATUSES))),
    ("silver_orders", "payment_method_allowed",
     "payment_method IN ({})".format(", ".join(f"'{s}'" for s in PAYMENT_METHODS))),
    ("silver_products", "price_non_negative", "price >= 0"),
    ("silver_order_items", "quantity_positive", "quantity > 0"),
    ("silver_order_items", "unit_price_non_negative", "unit_price >= 0"),
    ("silver_shipments", "delivered_requires_shipped", "delivered_at IS NULL OR shipped_at IS NOT NULL"),
    ("silver_shipments", "delivered_after_shipped", "delivered_at >= shipped_at"),
    ("quarantine", "status_allowed", "status IN ('open', 'revalidated', 'superseded', 'wont_fix')"),
    ("quarantine", "resolution_consistent", "(status = 'open') = (resolved_at IS NULL)"),
    ("pipeline_runs", "status_allowed", "status IN ('running', 'success', 'failed')"),
]
CONSTRAINT_SELECT = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{n}' AS check_name, count(*) FILTER (WHERE NOT coalesce({rule}, true)) AS failures "
    f"FROM {t}" for t, n, rule in _CONSTRAINTS)
SQL["check_constraints"] = _with(silver_ctes("orders", "products", "order_items", "shipments")) + CONSTRAINT_SELECT

SQL["quality_report"] = _with(*_QUALITY_BASE, f"nn AS ({NOT_NULL_SELECT})", f"un AS ({UNIQUE_SELECT})",
                              f"rel AS ({RELATIONSHIP_SELECT})", f"con AS ({CONSTRAINT_SELECT})") + """SELECT table_name, column_name, 'not_null' AS "check", failures, failures = 0 AS passed FROM nn
UNION ALL SELECT table_name, column_names, 'unique', failures, failures = 0 FROM un
UNION ALL SELECT split_part(child, '.', 1), split_part(child, '.', 2), 'relationships', failures, failures = 0 FROM rel
UNION ALL SELECT table_name, NULL, check_name, failures, failures = 0 FROM con"""

# Alerts at 2027-01-01T00:00:00Z with the default thresholds.
_STREAK = SQL["zero_row_streak"]
_RATE = SQL["rejection_rate"]
SOURCE_ALERTS_SELECT = f"""SELECT 'consecutive_zero_row_runs' AS check_name, source_system, resource,
       CAST(streak AS DOUBLE) AS observed_value, 3.0 AS threshold FROM ({_STREAK}) WHERE fired
UNION ALL
SELECT 'rejection_rate_percentage', source_system, resource, rate, 5.0 FROM ({_RATE}) WHERE fired"""
GLOBAL_ALERTS_SELECT = f"""SELECT 'open_quarantine_count' AS check_name, CAST(NULL AS VARCHAR) AS source_system,
       CAST(NULL AS VARCHAR) AS resource, CAST(open_count AS DOUBLE) AS observed_value, 100.0 AS threshold
FROM ({SQL["open_quarantine_count"]}) WHERE fired
UNION ALL SELECT 'oldest_open_quarantine_age_hours', NULL, NULL, age_hours, 168.0 FROM ({SQL["oldest_quarantine_age"]}) WHERE fired
UNION ALL SELECT 'stuck_runs', NULL, NULL, CAST(stuck_count AS DOUBLE), 15.0 FROM ({SQL["stuck_runs"]}) WHERE fired"""
SQL["source_alerts"] = SOURCE_ALERTS_SELECT
SQL["global_alerts"] = GLOBAL_ALERTS_SELECT

_ENTRY = """check_name || CASE WHEN source_system IS NOT NULL OR resource IS NOT NULL
                             THEN ' for ' || resource || ' from ' || source_system ELSE '' END
       || ': observed=' || CASE WHEN check_name IN ('consecutive_zero_row_runs', 'open_quarantine_count', 'stuck_runs')
                                THEN CAST(CAST(observed_value AS BIGINT) AS VARCHAR)
                                ELSE CAST(observed_value AS VARCHAR) END
       || ', threshold=' || CAST(CAST(threshold AS BIGINT) AS VARCHAR)"""
SQL["alert_summary"] = f"""SELECT count(*) AS alert_count,
       'Pipeline checks triggered: ' || array_to_string(list_sort(list({_ENTRY})), '; ') AS message
FROM ({SOURCE_ALERTS_SELECT} UNION ALL {GLOBAL_ALERTS_SELECT}) HAVING count(*) > 0"""
SQL["source_checks"] = f"""SELECT s.source_system, s.resource, a.entries IS NULL AS ready,
       CASE WHEN a.entries IS NOT NULL THEN 'Pipeline checks triggered: ' || array_to_string(list_sort(a.entries), '; ') END AS message
FROM (SELECT DISTINCT source_system, resource FROM pipeline_runs) s
LEFT JOIN (SELECT source_system, resource, list({_ENTRY}) AS entries FROM ({SOURCE_ALERTS_SELECT}) GROUP BY 1, 2) a
  USING (source_system, resource)"""
for _name, _check in (("global_checks_frequent", "stuck_runs"), ("global_checks_hourly", "open_quarantine_count"),
                      ("global_checks_daily", "oldest_open_quarantine_age_hours")):
    SQL[_name] = f"""SELECT check_name, observed_value, threshold, 'Pipeline checks triggered: ' || {_ENTRY} AS message
FROM ({GLOBAL_ALERTS_SELECT}) WHERE check_name = '{_check}'"""
del _name, _check, _t, _cols, _c

SQL["source_freshness"] = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS resource, {e.cadence_minutes} AS cadence_minutes, max(ingested_at) AS last_landed_at, "
    f"(epoch_us({_AS_OF}) - epoch_us(max(ingested_at))) / 60000000.0 AS lag_minutes, "
    f"coalesce((epoch_us({_AS_OF}) - epoch_us(max(ingested_at))) / 60000000.0 > {e.cadence_minutes}, true) AS late "
    f"FROM bronze_{n}" for n, e in ENTITIES.items())

# Jobs and streams whose result is another query's result.
SQL["transform_dimensions"] = SQL["dim_customer"]
SQL["transform_orders"] = SQL["fct_order_items"]
SQL["transform_shipments"] = SQL["silver_shipments"]
SQL["stream_upsert_orders"] = SQL["silver_orders"]
SQL["stream_customer_history"] = SQL["customer_snapshot"]
SQL["full_refresh"] = _with(*_QUALITY_BASE) + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {src}" for t, src in (
        ("silver_customers", "silver_customers"), ("silver_products", "silver_products"),
        ("silver_orders", "silver_orders"), ("silver_order_items", "silver_order_items"),
        ("silver_shipments", "silver_shipments"), ("customer_history", "customer_history"),
        ("dim_date", "dim_date"), ("dim_customer", "dim_customer"), ("dim_product", "dim_product"),
        ("fct_orders", "fct_orders"), ("fct_order_items", "fct_order_items")))

# Screening and the quarantine, at 2027-01-01T00:00:00Z for source system storefront_db_00.
# New entries are open; their id is one above the largest existing id plus
# ingestion_id * 5 + the entity's position (customers 0 ... shipments 4).
_NOW = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_ORDINAL = {n: i for i, n in enumerate(ENTITIES)}


def _new_entries(name: str) -> str:
    return (f"SELECT (SELECT coalesce(max(quarantine_id), 0) + 1 FROM quarantine) + ingestion_id * 5 + "
            f"{_ORDINAL[name]} AS quarantine_id, 'storefront_db_00' AS source_system, '{name}' AS resource, "
            f"resource_pk, '{name}' AS bronze_table, ingestion_id, errors, 'open' AS status, "
            f"{_NOW} AS quarantined_at, CAST(NULL AS TIMESTAMPTZ) AS resolved_at FROM {name}_parsed p "
            f"WHERE len(errors) > 0 AND NOT EXISTS (SELECT 1 FROM quarantine q "
            f"WHERE q.bronze_table = '{name}' AND q.ingestion_id = p.ingestion_id)")


for _n in ENTITIES:
    SQL[f"screen_{_n}"] = _with(parsed_cte(ENTITIES[_n])) + _new_entries(_n)
SQL["quarantine_append"] = _with(*[parsed_cte(ENTITIES[n]) for n in ENTITIES]) + \
    "SELECT * FROM quarantine\nUNION ALL\n" + "\nUNION ALL\n".join(_new_entries(n) for n in ENTITIES)
_VALID_IDS = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS bronze_table, resource_pk, ingestion_id FROM {n}_parsed "
    f"WHERE len(errors) = 0 AND resource_pk IS NOT NULL" for n in ENTITIES)
SQL["quarantine_resolve"] = _with(*[parsed_cte(ENTITIES[n]) for n in ENTITIES],
                                  f"valid_ids AS ({_VALID_IDS})") + f"""SELECT q.quarantine_id, q.source_system, q.resource,
       q.resource_pk, q.bronze_table, q.ingestion_id, q.errors,
       CASE WHEN s.quarantine_id IS NOT NULL THEN 'superseded' ELSE q.status END AS status, q.quarantined_at,
       CASE WHEN s.quarantine_id IS NOT NULL THEN {_NOW} ELSE q.resolved_at END AS resolved_at
FROM quarantine q LEFT JOIN (
    SELECT DISTINCT q2.quarantine_id FROM quarantine q2 JOIN valid_ids v
      ON v.bronze_table = q2.bronze_table AND v.resource_pk = q2.resource_pk AND v.ingestion_id > q2.ingestion_id
    WHERE q2.status = 'open') s ON q.quarantine_id = s.quarantine_id"""
del _n
