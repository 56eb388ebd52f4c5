WITH
earners AS (
    SELECT menu_item_id, sum(total) AS takings FROM history_lines
    WHERE menu_item_id IS NOT NULL GROUP BY ALL HAVING takings > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(takings) OVER best AS so_far,
        sum(takings) OVER () AS everything
    FROM earners WINDOW best AS (ORDER BY takings DESC, menu_item_id)
)
SELECT menu_item_id, takings::DOUBLE AS revenue, position, so_far / everything AS cumulative_share,
    CASE WHEN so_far - takings < everything * 0.8 THEN 'A'
         WHEN so_far - takings < everything * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
