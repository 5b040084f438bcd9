-- uses: clean_products
SELECT nombre_producto, stock_disponible, categoria FROM clean_products WHERE stock_disponible < 10
