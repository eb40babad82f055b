-- The first and last history month of each `run`.
SELECT as_of,
    strftime((date_trunc('month', as_of) - INTERVAL 3 MONTH)::DATE + (day(as_of) - 1)::INT, '%Y%m')
        ::INT AS history_from,
    strftime((date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE + (day(as_of) - 1)::INT, '%Y%m')
        ::INT AS history_to
FROM run
