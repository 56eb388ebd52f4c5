WITH measured AS (
    SELECT establishment_id, order_date, revenue::DOUBLE AS revenue,
        avg(revenue::DOUBLE) OVER baseline AS baseline_mean,
        stddev_samp(revenue::DOUBLE) OVER baseline AS baseline_stddev
    FROM cafe_days
    WINDOW baseline AS (
        PARTITION BY establishment_id ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER baseline >= 14 AND min(revenue) OVER baseline < max(revenue) OVER baseline
)
SELECT *, (revenue - baseline_mean) / baseline_stddev AS z_score FROM measured WHERE abs(z_score) > 3
