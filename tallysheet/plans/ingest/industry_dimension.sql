-- Each listed task's name and industry.
SELECT batch, industry FROM tasks
