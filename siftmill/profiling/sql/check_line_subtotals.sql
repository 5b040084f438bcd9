-- uses: finding_counts
FROM finding_counts WHERE check_name = 'money' AND tabla = 'detalle_pedidos'
