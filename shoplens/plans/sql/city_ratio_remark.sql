-- The city remark of every area and product.
WITH {clicks}, {remarks} SELECT * FROM remarks
