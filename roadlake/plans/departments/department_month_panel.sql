SELECT m.*, earlier.accidents AS previous_accidents
FROM department_months m
LEFT JOIN department_months earlier
    ON earlier.department = m.department AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
