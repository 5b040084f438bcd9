"""Schemas, allowed values and foreign keys for the shop's five raw tables."""

from datetime import datetime

from siftmill.schema import ForeignKey, TableSpec

# Default reference time that the built-in queries evaluate dates against.
# It is fixed so that results are reproducible for the same extracts.
AS_OF = datetime(2025, 1, 15)

# Reference data: the values that the business accepts, in their canonical spelling.
COUNTRIES = ("Colombia", "México", "Argentina", "Chile", "Perú", "Ecuador")
CATEGORIES = ("Deportes", "Ropa", "Hogar", "Alimentos", "Electrónica")
ORDER_STATUSES = (
    "entregado",
    "pendiente",
    "cancelado",
    "en_camino",
    "enviado",
    "devuelto",
)
CHANNELS = ("web", "mobile", "tienda_fisica", "marketplace")
PAYMENT_METHODS = (
    "pse",
    "efectivo",
    "transferencia",
    "credito_tienda",
    "tarjeta_credito",
)
DEVICES = ("mobile", "desktop", "tablet")
EVENT_TYPES = (
    "view",
    "click",
    "purchase",
    "search",
    "add_to_cart",
    "remove_from_cart",
    "checkout",
    "page_view",
)

# Every extract ends with the data owner's address and a data classification label.
_STEWARDSHIP_TYPES = {"data_owner": "string", "clasificacion_dato": "string"}

CUSTOMERS = TableSpec(
    name="clientes",
    types={
        "cliente_id": "string",
        "nombre": "string",
        "apellido": "string",
        "email": "string",
        "telefono": "string",
        "ciudad": "string",
        "pais": "string",
        "segmento": "string",
        "fecha_registro": "date",
        "fecha_consentimiento": "date",
        "activo": "boolean",
        **_STEWARDSHIP_TYPES,
    },
    critical=("cliente_id", "email", "fecha_registro"),
)

PRODUCTS = TableSpec(
    name="productos",
    types={
        "producto_id": "string",
        "nombre_producto": "string",
        "categoria": "string",
        "subcategoria": "string",
        "precio_venta": "decimal(12,2)",
        "costo": "decimal(12,2)",
        "stock_disponible": "int",
        "proveedor_id": "string",
        "nombre_proveedor": "string",
        "fecha_creacion": "date",
        "activo": "boolean",
        **_STEWARDSHIP_TYPES,
    },
    critical=("producto_id", "nombre_producto", "precio_venta"),
    allowed_values={"categoria": CATEGORIES},
    raw_only=tuple(_STEWARDSHIP_TYPES),
)

ORDERS = TableSpec(
    name="pedidos",
    types={
        "pedido_id": "string",
        "cliente_id": "string",
        "fecha_pedido": "date",
        "fecha_entrega": "date",
        "estado": "string",
        "canal": "string",
        "metodo_pago": "string",
        "pais_envio": "string",
        "total_bruto": "decimal(14,2)",
        "descuento_pct": "decimal(5,2)",
        "total_neto": "decimal(14,2)",
        **_STEWARDSHIP_TYPES,
    },
    critical=("pedido_id", "cliente_id", "fecha_pedido"),
    allowed_values={
        "estado": ORDER_STATUSES,
        "canal": CHANNELS,
        "metodo_pago": PAYMENT_METHODS,
        "pais_envio": COUNTRIES,
    },
    date_order=(("fecha_pedido", "fecha_entrega"),),
    raw_only=tuple(_STEWARDSHIP_TYPES),
)

ORDER_LINES = TableSpec(
    name="detalle_pedidos",
    types={
        "item_id": "string",
        "pedido_id": "string",
        "producto_id": "string",
        "cantidad": "int",
        "precio_unitario": "decimal(12,2)",
        "descuento_pct": "decimal(5,2)",
        "subtotal": "decimal(14,2)",
        **_STEWARDSHIP_TYPES,
    },
    critical=("item_id", "pedido_id", "producto_id"),
    raw_only=tuple(_STEWARDSHIP_TYPES),
)

EVENTS = TableSpec(
    name="eventos",
    types={
        "evento_id": "string",
        "cliente_id": "string",
        "session_id": "string",
        "tipo_evento": "string",
        "timestamp_evento": "timestamp",
        "producto_id": "string",
        "dispositivo": "string",
        "pais": "string",
        "duracion_seg": "int",
        **_STEWARDSHIP_TYPES,
    },
    critical=("evento_id", "session_id", "tipo_evento", "duracion_seg"),
    allowed_values={
        "tipo_evento": EVENT_TYPES,
        "dispositivo": DEVICES,
        "pais": COUNTRIES,
    },
    raw_only=tuple(_STEWARDSHIP_TYPES),
    synonyms={"timestamp": "timestamp_evento"},
)

TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES, EVENTS)

# A row that violates several foreign keys is reported under the first one listed.
FOREIGN_KEYS = (
    ForeignKey(ORDERS, "cliente_id", CUSTOMERS),
    ForeignKey(ORDER_LINES, "pedido_id", ORDERS),
    ForeignKey(ORDER_LINES, "producto_id", PRODUCTS),
    ForeignKey(EVENTS, "cliente_id", CUSTOMERS, optional=True),
)
