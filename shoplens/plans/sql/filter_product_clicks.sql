-- Visit actions that clicked a real product.
SELECT * FROM visit_action WHERE click_product_id > 0
