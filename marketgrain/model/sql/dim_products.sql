SELECT * FROM labelled_products
