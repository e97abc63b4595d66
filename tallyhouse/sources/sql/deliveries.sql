-- DuckDB takes trailing commas, NaN and Infinity for JSON, so they are looked for outside strings.
SELECT *, list_transform(items, lambda item: CASE
    WHEN json_type(item, '$.product_name') = 'VARCHAR' AND json_type(item, '$.units_sold') IN ('BIGINT', 'UBIGINT')
        AND try_cast(json_extract_string(item, '$.units_sold') AS BIGINT) IS NOT NULL
    THEN {'product_name': json_extract_string(item, '$.product_name'),
          'units_sold': try_cast(json_extract_string(item, '$.units_sold') AS BIGINT)} END) AS sales
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN document IS NOT NULL THEN [document::JSON] END AS items
    FROM (
        SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|(?i)nan|inf') THEN payload END AS document
        FROM sales_messages
    )
)
