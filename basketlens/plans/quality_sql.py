"""Reference SQL (DuckDB) for the data-quality checks."""

from basketlens.sources.schemas import FOREIGN_KEYS, TABLE_NAMES, primary_key, string_columns, text_limit

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLE_NAMES
)

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({primary_key(t)} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} GROUP BY {primary_key(t)} HAVING count(*) > 1 OR {primary_key(t)} IS NULL"
    for t in TABLE_NAMES
)

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST(ch.{primary_key(c)} AS BIGINT) AS row_key, "
    f"CAST(ch.{col} AS BIGINT) AS missing_value FROM {c} ch "
    f"WHERE ch.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} pa WHERE pa.{k} = ch.{col})"
    for c, col, p, k in FOREIGN_KEYS
)


def _length_check(table: str, column: str) -> str:
    limit, unit = text_limit(table, column)
    measure = f"octet_length(encode({column}))" if unit == "bytes" else f"length({column})"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS violations "
            f"FROM {table} WHERE {column} IS NOT NULL AND {measure} > {limit} HAVING count(*) > 0")


TYPE_VIOLATIONS_SQL = " UNION ALL ".join(
    _length_check(t, c) for t in TABLE_NAMES for c in string_columns(t)
)

DUPLICATE_CUSTOMER_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_norm, CAST(count(*) AS BIGINT) AS duplicate_count
FROM customers GROUP BY 1 HAVING count(*) > 1
ORDER BY duplicate_count DESC, email_norm ASC NULLS FIRST
"""

CATEGORY_NAME_MISMATCHES_SQL = """
SELECT category_id, category_name, category_name_raw FROM categories
WHERE lower(trim(category_name)) <> lower(trim(category_name_raw))
"""


DISCOUNT_EXCEPTIONS_SQL = """
SELECT order_item_id, order_id, quantity, unit_price_gbp, discount_gbp FROM order_items
WHERE discount_gbp > quantity * unit_price_gbp
"""
