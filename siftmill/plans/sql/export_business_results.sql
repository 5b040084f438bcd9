-- uses: top_customers, sales_by_country, top_products, event_type_counts
-- uses: low_stock, sales_by_payment_method, avg_ticket_by_channel
-- uses: activation_rate, avg_discount_by_category, avg_duration_by_device
FROM (
    SELECT 'q1_top_10_clientes_valor',
        'cliente_id,nombre,apellido,total_gastado',
        count(*), sum(total_gastado)::DOUBLE
    FROM top_customers
    UNION ALL
    SELECT 'q2_ventas_por_pais',
        'pais_envio,total_pedidos,ingresos_totales',
        count(*), sum(ingresos_totales)::DOUBLE
    FROM sales_by_country
    UNION ALL
    SELECT 'q3_productos_mas_vendidos',
        'nombre_producto,unidades_vendidas',
        count(*), sum(unidades_vendidas)::DOUBLE
    FROM top_products
    UNION ALL
    SELECT 'q4_conversion_eventos',
        'tipo_evento,cantidad_interacciones',
        count(*), sum(cantidad_interacciones)::DOUBLE
    FROM event_type_counts
    UNION ALL
    SELECT 'q5_stock_critico',
        'nombre_producto,stock_disponible,categoria',
        count(*), sum(stock_disponible)::DOUBLE
    FROM low_stock
    UNION ALL
    SELECT 'q6_pedidos_por_metodo_pago',
        'metodo_pago,volumen_pedidos,monto_total_acumulado',
        count(*), sum(monto_total_acumulado)::DOUBLE
    FROM sales_by_payment_method
    UNION ALL
    SELECT 'q7_ticket_promedio_por_canal',
        'canal,ticket_promedio',
        count(*), sum(ticket_promedio)::DOUBLE
    FROM avg_ticket_by_channel
    UNION ALL
    SELECT 'q8_tasa_activacion_clientes',
        'total_universo_clientes,clientes_activos_con_compra,porcentaje_activacion',
        count(*), sum(porcentaje_activacion)::DOUBLE
    FROM activation_rate
    UNION ALL
    SELECT 'q9_descuento_promedio_por_categoria',
        'categoria,porcentaje_descuento_medio',
        count(*), sum(porcentaje_descuento_medio)::DOUBLE
    FROM avg_discount_by_category
    UNION ALL
    SELECT 'q10_duracion_sesiones_dispositivo',
        'dispositivo,promedio_segundos_sesion',
        count(*), sum(promedio_segundos_sesion)::DOUBLE
    FROM avg_duration_by_device
) AS results(result_name, header_line, data_rows, measure_total)
