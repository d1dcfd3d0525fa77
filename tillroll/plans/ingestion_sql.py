"""DuckDB reference SQL for parsing and validating imported text lines."""

# Deduplicate the lines and replace missing-value markers with null.
_NORMALIZED_TEXT = """
SELECT DISTINCT row_id,
       CASE WHEN trim(COLUMNS(* EXCLUDE (row_id)), ' ')
                 NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan')
            THEN COLUMNS(* EXCLUDE (row_id)) END
FROM text_lines
"""

_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d": "%Y-%m-%dT%H:%M:%S",
    r"\d{4}-\d\d-\d\d \d\d:\d\d": "%Y-%m-%d %H:%M",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
    r"\d\d[A-Za-z]{3}\d{4}:\d\d:\d\d:\d\d": "%d%b%Y:%H:%M:%S",
}
_DATE_CASES = " ".join(f"""
    WHEN regexp_full_match(invoice_date, ' *{pattern} *')
    THEN try_strptime(upper(trim(invoice_date)), '{date_format}')
    """ for pattern, date_format in _DATE_FORMATS.items())
_INTEGER_PATTERN = r"' *[+-]?\d+(\.0*)? *'"
_DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+) *'"

PARSED_INVOICE_DATES = f"""
SELECT row_id, CASE {_DATE_CASES} END AS parsed_date,
       CASE WHEN invoice_date IS NULL THEN 'missing'
            WHEN parsed_date IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM ({_NORMALIZED_TEXT})
"""

_MALFORMED_CHECKS = ", ".join(
    f"if(given.{name} IS NOT NULL AND typed.{name} IS NULL, '{name}', NULL)"
    for name in (
        "quantity",
        "invoice_date",
        "price",
        "customer_id",
        "discount",
        "shipping_cost",
    )
)

VALIDATED_TEXT_LINES = f"""
WITH given AS ({_NORMALIZED_TEXT}),
typed AS (
    SELECT * REPLACE (
        try_cast(if(quantity SIMILAR TO {_INTEGER_PATTERN}, quantity, NULL) AS BIGINT) AS quantity,
        CASE {_DATE_CASES} END AS invoice_date,
        if(price SIMILAR TO {_DECIMAL_PATTERN}, price, NULL)::DOUBLE AS price,
        try_cast(if(customer_id SIMILAR TO {_INTEGER_PATTERN}, customer_id, NULL) AS BIGINT) AS customer_id,
        if(discount SIMILAR TO {_DECIMAL_PATTERN}, discount, NULL)::DOUBLE AS discount,
        if(shipping_cost SIMILAR TO {_DECIMAL_PATTERN}, shipping_cost, NULL)::DOUBLE AS shipping_cost
    )
    FROM given
)
SELECT typed.*, concat_ws(',', {_MALFORMED_CHECKS}) AS bad_fields FROM typed JOIN given USING (row_id)
"""
