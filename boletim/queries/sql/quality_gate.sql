SELECT *, bool_and(passed) OVER (PARTITION BY ano) AS gate_passed
FROM gate
