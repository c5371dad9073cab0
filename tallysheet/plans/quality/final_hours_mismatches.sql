-- Assignments whose final hours are not effective hours plus bonus less penalty.
SELECT
    row_id, batch, worker_id, final_hours, effective_hours + bonus - penalty AS expected_hours,
    final_hours - expected_hours AS excess_hours
FROM sheet WHERE abs(excess_hours) > 1e-6
