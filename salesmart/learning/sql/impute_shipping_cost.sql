-- Every line with positive sales, and the part that it plays for the model.
-- Leaves out: predicted_cost
SELECT
    row_id, order_id, sales, shipping_cost,
    if(shipping_cost > 0, if(year(order_date) >= 2024, 'test', 'train'), 'impute') AS line_role
FROM staged_lines
WHERE sales > 0
