SELECT * FROM category_shares WHERE column_name IN ('gender', 'risk')
