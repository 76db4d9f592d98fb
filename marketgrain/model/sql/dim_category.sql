SELECT DISTINCT category_english FROM labelled_products
