"""DuckDB SQL fragments shared by multiple queries.

The validation rules are hardcoded here rather than derived from the table specs, so that the SQL also
verifies the specs independently.
"""

NOW = "TIMESTAMP '2024-01-15 00:00:00'"

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _parse_cell_sql(cell: str, pattern: str, parsed_expr: str, default: str) -> str:
    return (
        f"CASE WHEN {cell} = 'DEFAULT' THEN {default} "
        f"WHEN regexp_full_match(trim({cell}, ' '), '{pattern}') THEN {parsed_expr} END"
    )


def integer(cell: str, default: str = "NULL") -> str:
    return _parse_cell_sql(
        cell, INTEGER_PATTERN, f"try_cast(trim({cell}) AS INTEGER)", default
    )


def decimal(cell: str, precision: int = 10) -> str:
    parsed_expr = (
        f"try_cast(try_cast(trim({cell}) AS DECIMAL(38,2)) AS DECIMAL({precision},2))"
    )
    return _parse_cell_sql(cell, DECIMAL_PATTERN, parsed_expr, "NULL")


def boolean(cell: str) -> str:
    pattern = "[tT]([rR][uU][eE])?|[fF]([aA][lL][sS][eE])?|[01]"
    return _parse_cell_sql(
        cell, pattern, f"lower(trim({cell})) IN ('true', 't', '1')", "true"
    )


def timestamp(cell: str) -> str:
    year_pattern = r"(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})"
    pattern = (
        year_pattern + r"-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?"
    )
    return _parse_cell_sql(
        cell, pattern, f"try_cast(left(trim({cell}), 26) AS TIMESTAMP)", NOW
    )


def text(cell: str, default: str = "NULL") -> str:
    return f"CASE WHEN {cell} = 'DEFAULT' THEN {default} ELSE {cell} END"


def exceeds_max_length(cell: str, max_length: int | str) -> str:
    return f"length(rtrim({cell}, ' ')) > {max_length}"


def lenient(expr: str) -> str:
    return f"strip_accents(lower(rtrim({expr}, ' ')))"


def compared(expr: str) -> str:
    """Return SQL that normalizes `expr` for comparison under the collation of the row's `dialect`."""
    return (
        f"CASE dialect WHEN 'postgres' THEN {expr} WHEN 'sqlserver' THEN lower(rtrim({expr}, ' ')) "
        f"ELSE {lenient(expr)} END"
    )


def explode_dialects(relation: str) -> str:
    return f"(SELECT *, unnest(['postgres', 'sqlserver', 'mysql']) AS dialect FROM {relation})"


def line_sum(lines_table: str, order_id: str = "o.order_id") -> str:
    total = "coalesce(sum(l.quantity * l.unit_price::DECIMAL(28,2)), 0)"
    return f"(SELECT {total} FROM {lines_table} l WHERE l.order_id = {order_id})"


def try_line_sum(lines_table: str, order_id: str = "o.order_id") -> str:
    return f"try_cast({line_sum(lines_table, order_id)} AS DECIMAL(12,2))"


def staged(table: str) -> str:
    return f"staged_rows s WHERE table_name = '{table}'"


# Staged rows cast to their declared types, each with the first validation rule it violates.
TYPED_CUSTOMERS = f"""typed_customers AS (
    SELECT staged_id, source_dialect, left(s.first_name, 100) AS first_name, left(s.last_name, 100) AS last_name,
           left(s.email, 320) AS email, left({text("s.phone")}, 20) AS phone,
           {timestamp("s.created_at")} AS created_at,
           CASE WHEN {text("s.first_name")} IS NULL OR {text("s.last_name")} IS NULL OR {text("s.email")} IS NULL
                     OR s.created_at IS NULL THEN 'not_null'
                WHEN {timestamp("s.created_at")} IS NULL THEN 'type'
                WHEN {exceeds_max_length("s.first_name", 100)} OR {exceeds_max_length("s.last_name", 100)}
                     OR {exceeds_max_length("s.email", 320)} OR {exceeds_max_length("s.phone", 20)} THEN 'length' END AS rule
    FROM {staged("customers")})"""

TYPED_PRODUCTS = f"""typed_products AS (
    SELECT staged_id, source_dialect, product_id, left(s.product_name, 200) AS product_name,
           {text("s.description")} AS description, {decimal("s.price")} AS price,
           {integer("s.stock_quantity", "0")} AS stock_quantity, {boolean("s.is_active")} AS is_active,
           {timestamp("s.created_at")} AS created_at,
           CASE WHEN product_id IS NULL OR {text("s.product_name")} IS NULL OR {text("s.price")} IS NULL
                     OR s.stock_quantity IS NULL OR s.is_active IS NULL OR s.created_at IS NULL THEN 'not_null'
                WHEN {decimal("s.price")} IS NULL OR {integer("s.stock_quantity", "0")} IS NULL
                     OR {boolean("s.is_active")} IS NULL OR {timestamp("s.created_at")} IS NULL THEN 'type'
                WHEN {exceeds_max_length("s.product_name", 200)} THEN 'length' END AS rule
    FROM {staged("products")})"""

TYPED_ORDERS = f"""typed_orders AS (
    SELECT staged_id, source_dialect, order_id, customer_id, {timestamp("s.order_date")} AS order_date,
           {decimal("s.total_amount", 12)} AS total_amount, left({text("s.status", "'pending'")}, 20) AS status,
           CASE WHEN order_id IS NULL OR customer_id IS NULL OR s.order_date IS NULL OR s.status IS NULL
                     OR {text("s.total_amount")} IS NULL OR s.created_at IS NULL THEN 'not_null'
                WHEN {timestamp("s.order_date")} IS NULL OR {decimal("s.total_amount", 12)} IS NULL
                     OR {timestamp("s.created_at")} IS NULL THEN 'type'
                WHEN {exceeds_max_length("s.status", 20)} THEN 'length' END AS rule
    FROM {staged("orders")})"""

TYPED_LINES = f"""typed_lines AS (
    SELECT staged_id, source_dialect, batch_id, order_id, product_id,
           {integer("s.quantity")} AS quantity, {decimal("s.unit_price")} AS unit_price,
           CASE WHEN order_id IS NULL OR product_id IS NULL OR {text("s.quantity")} IS NULL
                     OR {text("s.unit_price")} IS NULL OR s.created_at IS NULL THEN 'not_null'
                WHEN {integer("s.quantity")} IS NULL OR {decimal("s.unit_price")} IS NULL
                     OR {timestamp("s.created_at")} IS NULL THEN 'type' END AS rule
    FROM {staged("order_items")})"""

# Each edit with its row key, its parsed value as a string, and the first validation rule it violates.
VALIDATED_EDITS = f"""editable(table_name, column_name, max_length) AS (
    VALUES ('customers', 'first_name', 100), ('customers', 'last_name', 100), ('customers', 'phone', 20),
           ('orders', 'status', 20), ('products', 'product_name', 200), ('products', 'description', NULL),
           ('products', 'price', NULL), ('products', 'is_active', NULL)),
checked_edits AS (
    SELECT e.*,
           CASE e.table_name WHEN 'customers' THEN customer_id WHEN 'orders' THEN order_id
                             WHEN 'products' THEN product_id END AS row_key,
           CASE e.column_name WHEN 'price' THEN ({decimal("edit_value")})::VARCHAR
                              WHEN 'is_active' THEN ({boolean("edit_value")})::VARCHAR
                              WHEN 'status' THEN left({text("edit_value", "'pending'")}, 20)
                              WHEN 'description' THEN {text("edit_value")}
                              ELSE left({text("edit_value")}, max_length) END AS value,
           CASE WHEN op NOT IN ('update', 'delete', 'guard') THEN 'unknown_op'
                WHEN e.table_name NOT IN ('customers', 'orders', 'products') THEN 'unknown_table'
                WHEN op <> 'guard' AND row_key IS NULL THEN 'missing_key'
                WHEN op = 'delete' THEN NULL
                WHEN c.column_name IS NULL THEN 'unknown_column'
                WHEN e.column_name NOT IN ('phone', 'description') AND value IS NULL
                     THEN if({text("edit_value")} IS NULL, 'not_null', 'type')
                WHEN {exceeds_max_length("edit_value", "max_length")} THEN 'length' END AS rule
    FROM changelog_edits e LEFT JOIN editable c ON c.table_name = e.table_name AND c.column_name = e.column_name)"""

LINE_COLUMNS = "order_item_id, order_id, product_id, quantity, unit_price"

LINE_CHANGES = "changes AS (SELECT DISTINCT * FROM order_item_changes WHERE op IN ('insert', 'update', 'delete'))"


def final_lines(condition: str = "true") -> str:
    """Build the CTEs that apply the change feed to the order lines.

    `changes` is the deduplicated feed, `winners` is each line's latest change among those matching
    `condition`, and `final_lines` is the result of applying `winners` to the stored lines.
    """
    return f"""{LINE_CHANGES},
    winners AS (
        SELECT * FROM changes WHERE {condition}
        QUALIFY change_seq = max(change_seq) OVER (PARTITION BY order_item_id)),
    final_lines AS (
        SELECT {LINE_COLUMNS} FROM shop_order_items ANTI JOIN winners USING (order_item_id)
        UNION ALL SELECT {LINE_COLUMNS} FROM winners WHERE op <> 'delete')"""


DEDUPLICATED_STOCK_CHANGES = "counted AS (SELECT DISTINCT * FROM stock_changes WHERE quantity_change IS NOT NULL)"
