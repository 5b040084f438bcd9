-- The source columns of the five raw tables, in order, with their declared types.
WITH listed(tabla, names) AS (VALUES
    ('clientes', ['cliente_id', 'nombre', 'apellido', 'email', 'telefono', 'ciudad', 'pais',
        'segmento', 'fecha_registro', 'fecha_consentimiento', 'activo']),
    ('productos', ['producto_id', 'nombre_producto', 'categoria', 'subcategoria', 'precio_venta',
        'costo', 'stock_disponible', 'proveedor_id', 'nombre_proveedor', 'fecha_creacion',
        'activo']),
    ('pedidos', ['pedido_id', 'cliente_id', 'fecha_pedido', 'fecha_entrega', 'estado', 'canal',
        'metodo_pago', 'pais_envio', 'total_bruto', 'descuento_pct', 'total_neto']),
    ('detalle_pedidos', ['item_id', 'pedido_id', 'producto_id', 'cantidad', 'precio_unitario',
        'descuento_pct', 'subtotal']),
    ('eventos', ['evento_id', 'cliente_id', 'session_id', 'tipo_evento', 'timestamp_evento',
        'producto_id', 'dispositivo', 'pais', 'duracion_seg'])
)
SELECT tabla, columna, column_no::INT AS column_no,
    CASE
        WHEN columna LIKE 'fecha%' THEN 'date'
        WHEN columna = 'timestamp_evento' THEN 'timestamp'
        WHEN columna = 'activo' THEN 'boolean'
        WHEN columna IN ('precio_venta', 'costo', 'precio_unitario') THEN 'decimal(12,2)'
        WHEN columna IN ('total_bruto', 'total_neto', 'subtotal') THEN 'decimal(14,2)'
        WHEN columna = 'descuento_pct' THEN 'decimal(5,2)'
        WHEN columna IN ('stock_disponible', 'cantidad', 'duracion_seg') THEN 'int'
    END AS declared_type,
    coalesce(declared_type SIMILAR TO 'int|decimal.*', false) AS is_number_column
FROM listed,
    unnest(names || ['data_owner', 'clasificacion_dato']) WITH ORDINALITY AS c(columna, column_no)
