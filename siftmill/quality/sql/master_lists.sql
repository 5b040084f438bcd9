-- The folded values that each listed column may hold.
SELECT tabla, columna, unnest(words) AS folded
FROM (VALUES
    ('eventos', 'tipo_evento', ['view', 'click', 'purchase', 'search', 'add_to_cart',
        'remove_from_cart', 'checkout', 'page_view']),
    ('eventos', 'dispositivo', ['mobile', 'desktop', 'tablet']),
    ('eventos', 'pais', ['colombia', 'méxico', 'argentina', 'chile', 'perú', 'ecuador']),
    ('pedidos', 'estado', ['entregado', 'pendiente', 'cancelado', 'en_camino', 'enviado',
        'devuelto']),
    ('pedidos', 'canal', ['web', 'mobile', 'tienda_fisica', 'marketplace']),
    ('pedidos', 'metodo_pago', ['pse', 'efectivo', 'transferencia', 'credito_tienda',
        'tarjeta_credito']),
    ('pedidos', 'pais_envio', ['colombia', 'méxico', 'argentina', 'chile', 'perú', 'ecuador']),
    ('productos', 'categoria', ['deportes', 'ropa', 'hogar', 'alimentos', 'electrónica'])
) AS lists(tabla, columna, words)
