-- The current delivery rows with day-first dates.
SELECT * EXCLUDE (valid_from, valid_to, most_recent),
       strftime(valid_from, '%d/%m/%Y') AS valid_from_text
FROM dim_delivery_details WHERE most_recent = 1
