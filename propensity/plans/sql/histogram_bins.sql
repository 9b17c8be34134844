WITH cells AS MATERIALIZED (
    SELECT column_name, value FROM @capped_cells
    WHERE value IS NOT NULL AND column_name IN ('administrative', 'administrative_duration', 'product_related',
                                                'product_related_duration', 'special_day', 'page_values')),
extents AS (
    SELECT column_name, min(value) AS low, max(value) AS high, (high - low) / ceil(log2(count(*)) + 1) AS target
    FROM cells GROUP BY column_name),
widths AS (
    SELECT extents.*, step, power, (step || 'e' || power)::DOUBLE AS width
    FROM extents, (VALUES (1), (2), (5)) AS steps (step), range(-300, 300) AS powers (power) WHERE low < high
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY round(abs(width / target - 1), 12), width) = 1),
edges AS (
    SELECT column_name, low, high, (multiple * step || 'e' || power)::DOUBLE AS lower_edge,
           ((multiple + 1) * step || 'e' || power)::DOUBLE AS upper_edge
    FROM (SELECT *, unnest(range((low / width)::BIGINT - 2, (high / width)::BIGINT + 2)) AS multiple FROM widths)),
bins AS (
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY lower_edge)::INT AS bin_no,
           lower_edge, upper_edge
    FROM edges WHERE upper_edge > low AND lower_edge < high
    UNION ALL SELECT column_name, 1, low, high FROM extents WHERE low = high)
SELECT column_name, bin_no, lower_edge, upper_edge,
       count(*) FILTER (value <= upper_edge AND (value > lower_edge OR bin_no = 1)) AS n
FROM bins JOIN cells USING (column_name) GROUP BY column_name, bin_no, lower_edge, upper_edge
