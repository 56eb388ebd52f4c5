-- Holds while no day outgrows one file.
SELECT arrived_at::DATE AS load_date, count(*) AS row_count,
    coalesce(sum(total), 0)::DOUBLE AS total,
    count(DISTINCT hour(arrived_at)) AS files_before, 1::BIGINT AS files_after
FROM all_lines WHERE origin = 'landed' GROUP BY load_date
