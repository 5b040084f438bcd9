"""Generate a small synthetic shop dataset with frequent edge cases.

Most rows are valid, so that joins and models have usable input. The rest exercise the boundaries
of the quality rules. Most foreign keys are skewed, with one hot key in a third of the rows. Arrival
order differs from both storage order and arrival date, and the data dictionary has conflicts.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from siftmill import shop
from siftmill.schema import TableSpec
from siftmill.sources.dictionary import DICTIONARY_TYPES

MISSING_VALUES = [None, "", "N/A", "nan", "NULL", "#N/A N/A"]
EDGE_CASE_TEXTS = [
    " ",
    " N/A",
    "N/a",
    "\ttab\xa0",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "ÑANDÚ 🙂",
    "call 3001234567 or x@y.co",
    "año1234567",
]
EDGE_CASE_NUMBERS = [
    *[
        "0",
        "-0.0",
        "-1",
        "0.001",
        " +5 ",
        "1e3",
        "1.2E+03",
        ".5",
        "5.",
        "0.005",
        "47.9",
        "1",
    ],
    *["5d", "1,5", "$9", "Infinity", "1e100", "\t5", "5\n", "٣"],
    *["2500", "3000000000", "1e15", "1.01"],
]
EDGE_CASE_DATES = [
    *[
        "2025-01-15",
        "2025-01-15 00:00:01",
        "2025-01-14T23:59:59",
        "2031-01-01",
        "9999-12-31",
    ],
    *[
        "2020-01-17",
        "2020-01-16T23:59:59",
        "2024-01-16",
        "2024-01-15 23:59:59",
        "0001-01-01",
    ],
    *[
        "2024-09-08 00:30:00",
        "2024-02-30",
        "31/12/2024",
        "0000-01-01",
        "2024-1-5",
        " 2024-01-05",
    ],
    *["2024-01-05 24:00:00", "2024-01-05 10:00", "2024-01-05T10:00:00Z", "1582-10-10"],
]
EDGE_CASE_EMAILS = [
    "josé@ñu.co",
    "a+b@x.co",
    "a@x.museum",
    "a@x",
    " a@x.co",
    "a@x.co\n",
    "e\u0301@x.co",
]
EDGE_CASE_IDS = [
    "cli-1",
    "AB-1",
    "ABCDE-1",
    "CLI-",
    "123",
    " CLI-1",
    "CLI-1\n",
    "CLI-٣",
    "XYZ-999999",
]
EDGE_CASE_PHONES = [
    "1",
    "12",
    "sin datos",
    "0000000",
    "+57 300 123 4567",
    "٣٠٠١٢٣٤٥٦٧",
    "(56) 9-123",
]

_GOVERNANCE_METADATA = ["team@shop.test", "interno"]


def _sample_edge_case_value(
    rng: Random, spec: TableSpec, column: str, valid_value: str | None
) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(MISSING_VALUES)
    if column in spec.number_columns:
        return rng.choice(EDGE_CASE_NUMBERS)
    if column in spec.date_columns:
        return rng.choice(EDGE_CASE_DATES)
    if column in spec.allowed_values or column == "pais":
        variants = [valid_value.upper(), f" {valid_value}\xa0", f"\t{valid_value}\n"]
        return rng.choice([*variants, "Mexico", " peru", "Me\u0301xico", "otro"])
    values_by_column = {
        "email": EDGE_CASE_EMAILS,
        "data_owner": EDGE_CASE_EMAILS,
        "telefono": EDGE_CASE_PHONES,
    }
    values_by_column["activo"] = ["TRUE", "fAlSe", "si", " true", "1"]
    return rng.choice(
        values_by_column.get(
            column, EDGE_CASE_IDS if column.endswith("_id") else EDGE_CASE_TEXTS
        )
    )


class _ExtractGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def reference(self, prefix: str, num_keys: int) -> str:
        is_hot_key = self.random.random() < 1 / 3
        return f"{prefix}-{1 if is_hot_key else self.random.randint(1, num_keys + 3)}"

    def day(self) -> date:
        is_recent = self.random.random() < 0.4
        return date(2025, 1, 14) - timedelta(
            self.random.randint(0, 130 if is_recent else 1900)
        )

    def customer(self, record_id: int) -> tuple[date, list]:
        choice, day = self.random.choice, self.day()
        return day, [
            f"CLI-{record_id}",
            choice(["Ana", " ANA ", "Íñigo"]),
            choice(["Paz", "de la O"]),
            f"{choice('uU')}{self.random.randint(1, 150)}@mail.test",
            f"300 555 {self.random.randint(1, 150):04}",
            choice(["Alta", "alta ", "Baja"]),
            choice(shop.COUNTRIES[:3]),
            choice(["uno", "dos"]),
            str(day),
            str(day + timedelta(choice([-1, 0, 0, 40]))),
            choice(["True", "False"]),
        ]

    def product(self, record_id: int) -> tuple[date, list]:
        choice = self.random.choice
        day = self.day()
        category = self.random.choice(shop.CATEGORIES)
        return day, [
            f"PROD-{record_id}",
            f"{category[:4]}x {choice(['Uno', 'Dos', *EDGE_CASE_TEXTS])}",
            category,
            "varios",
            choice(["10.00", "20.50", "999.99"]),
            choice(["5.25", "10", "9.995"]),
            choice(["0.0", "9.0", "10.0", "-3", "400.0", None]),
            "PROV-1",
            'Casa "Uno", S.A.',
            str(day),
            "True",
        ]

    def order(self, record_id: int) -> tuple[date, list]:
        choice, day = self.random.choice, self.day()
        gross = choice([10, 20, 20.01, 41, 30.5])
        discount = choice([0, 0.1, 0.25])
        return day, [
            f"PED-{record_id}",
            self.reference("CLI", 90),
            str(day),
            choice([None, None, str(day), f"{day}T08:00:00"]),
            choice(shop.ORDER_STATUSES),
            choice(shop.CHANNELS),
            choice(shop.PAYMENT_METHODS),
            choice(shop.COUNTRIES),
            f"{gross:.2f}",
            str(discount),
            f"{gross * (1 - discount) + choice([0, 0, 0, 0.01, 0.02]):.2f}",
        ]

    def line(self, record_id: int) -> tuple[date, list]:
        units = self.random.choice([1, 1, 2, 3])
        price = self.random.choice([10, 20.5])
        foreign_keys = [self.reference("PED", 400), self.reference("PROD", 60)]
        amounts = [str(units), str(price), "0.0", str(units * price)]
        return self.day(), [f"ITEM-{record_id}", *foreign_keys, *amounts]

    def event(self, record_id: int) -> tuple[date, list]:
        """Generate an event near one of a few midnights, on or just after a 30-minute boundary."""
        choice = self.random.choice
        session_id = self.reference("SES", 80)
        start = datetime(2024, 8, 30) + timedelta(
            int(session_id[4:]) % 5 * 4 + choice([0, 0, 0, 9])
        )
        event_time = start + timedelta(
            seconds=1800 * self.random.randint(-4, 4) + choice([0, 0, 1])
        )
        customer_id = choice([None, *[f"CLI-{session_id[4:]}"] * 2])
        return event_time.date() + timedelta(choice([0, 0, 0, 1, 4, 7, 7, 8, -1])), [
            f"EVT-{record_id}",
            customer_id,
            session_id,
            choice([*shop.EVENT_TYPES, "add_to_cart"]),
            event_time.isoformat(sep=choice(" T")),
            choice([None, "PROD-1", "PROD-1", "PROD-2"]),
            choice(["mobile"] * 6 + ["tablet"]),
            choice(shop.COUNTRIES),
            f"{self.random.randint(1, 90)}.0",
        ]

    def cells(
        self, spec: TableSpec, row_factory: Callable, record_id: int
    ) -> tuple[date, dict]:
        day, values = row_factory(record_id)
        row = dict(zip(spec.columns, [*values, *_GOVERNANCE_METADATA], strict=True))
        for column in self.random.sample(
            spec.columns, self.random.choice([0, 0, 1, 1, 2])
        ):
            row[column] = _sample_edge_case_value(
                self.random, spec, column, row[column]
            )
        return day, row

    def table(
        self, spec: TableSpec, row_factory: Callable, num_keys: int
    ) -> list[dict]:
        duplicate_ids = [2] * (num_keys // 2) + [
            self.random.randint(3, num_keys) for _ in range(num_keys // 4)
        ]
        records = [
            self.cells(spec, row_factory, record_id)
            for record_id in [*range(2, num_keys + 1), *duplicate_ids]
        ]
        records += self.random.sample(records, num_keys // 10)
        day, valid_values = row_factory(1)
        records.append(
            (
                day,
                dict(
                    zip(
                        spec.columns,
                        [*valid_values, *_GOVERNANCE_METADATA],
                        strict=True,
                    )
                ),
            )
        )
        row_numbers = self.random.sample(range(-5, 10**12), len(records))
        return [
            {"fila": n, "lote": day, **row}
            for n, (day, row) in zip(row_numbers, records, strict=True)
        ]

    def dictionary(self) -> list[dict]:
        choice = self.random.choice
        retention_days = {
            "clientes": 1825,
            "productos": None,
            "pedidos": 1825,
            "eventos": 365,
        }
        entries = [
            {
                "tabla": spec.name,
                "columna": column,
                "tipo_dato": "TEXT",
                "descripcion": choice(EDGE_CASE_TEXTS),
                "es_pii": (
                    "sí"
                    if column in ("nombre", "email")
                    else choice(["No", None, "", "Si"])
                ),
                "retencion_dias": (
                    choice([None, 0, 100, 10**6])
                    if index
                    else retention_days.get(spec.name)
                ),
                "clasificacion": choice([" interno\t", None]),
                "constraint_tipo": None if index else "pk",
            }
            for spec in shop.TABLES
            for index, column in enumerate(spec.columns)
            if column not in ("apellido", "canal")
        ]
        entries += [
            {
                "tabla": "clientes",
                "columna": "segmento",
                "es_pii": "SÍ",
                "retencion_dias": 1,
            },
            *({"tabla": name} for name in (None, "", "Clientes", "../a=b/ñ", "N/A")),
        ]
        rows = [{"fila": 3 * index, **entry} for index, entry in enumerate(entries)]
        return self.random.sample(rows, len(rows))

    def order_file(self) -> str | None:
        choice = self.random.choice
        columns = shop.ORDERS.columns
        header = choice(
            [columns] * 6
            + [
                columns[::-1],
                ["nota", *columns, "nota"],
                columns[1:],
                [*columns, "canal"],
            ]
            + [[" pedido_id", *columns[1:], ""]]
        )
        buffer = io.StringIO()
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(header)
        for _ in range(self.random.randint(0, 14)):
            _, row = self.cells(
                shop.ORDERS, self.order, int(self.reference("PED", 450)[4:])
            )
            record = [row.get(name, 'x,"\n') for name in header]
            writer.writerow(record[: choice([None, None, None, 12, 5, 0])])
        suffixes = [""] * 12 + ['"cut off', 'a"b', '"a"b', "a\rb", "," * 30, "PED-7"]
        content = (
            choice(["", "", "\ufeff", "\r\n\n"]) + buffer.getvalue() + choice(suffixes)
        )
        return choice([content] * 20 + [None, "", "\n"])

    def ledger(self) -> list[dict]:
        entries = []
        for run in (
            "2024-01-02_00-00-00",
            "2024-10-01_00-00-00",
            "2024-09-30_00-00-00",
        ):
            for table, total in (("A", 20_000), ("B", 0), ("C", 100), ("a", 7)):
                for step in range(self.random.randint(1, 30)):
                    passed_count = total - self.random.choice([0, 1, 10, 201, -201])
                    entries.append(
                        {"ejecucion": run, "anotado": shop.AS_OF, "tabla": table}
                        | {
                            "regla": f"R{step}",
                            "total_recibidos": total,
                            "pasan_a_calidad": passed_count,
                        }
                    )
        self.random.shuffle(entries)
        return [{"fila": 7 * index, **entry} for index, entry in enumerate(entries)]

    def answers(self) -> list[dict]:
        texts = [
            None,
            "",
            "1500000.50",
            "123456",
            "1" * 16,
            "100 200 3004",
            "_1234567",
            "a@b.c",
        ]
        texts += [
            "𝐀1234567",
            "🙂1234567",
            "x\n١٢٣٤٥٦٧",
            "a" * 50_000 + " b@c.de",
            *EDGE_CASE_TEXTS,
        ]
        statements = [None, "SELECT 1", "select NOMBRE_producto", "-- Email"]
        rows = [
            {"respuesta_id": answer_id, "emitida": shop.AS_OF, "respuesta": text}
            | {"consulta_sql": self.random.choice(statements)}
            for answer_id, text in enumerate(texts)
        ]
        return rows + rows[:5]


def generate_extracts(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of all nine extracts, keyed by table name."""
    generator = _ExtractGenerator(seed)
    arrival_times = [
        datetime.combine(generator.day(), datetime.min.time()) for _ in range(12)
    ]
    return {
        "clientes": generator.table(shop.CUSTOMERS, generator.customer, 90),
        "productos": generator.table(shop.PRODUCTS, generator.product, 60),
        "pedidos": generator.table(shop.ORDERS, generator.order, 400),
        "detalle_pedidos": generator.table(shop.ORDER_LINES, generator.line, 1200),
        "eventos": generator.table(shop.EVENTS, generator.event, 1200),
        "diccionario_datos": generator.dictionary(),
        "archivos_pedidos": [
            {
                "archivo_id": file_id,
                "archivo": f"{file_id % 40}.csv",
                "contenido": generator.order_file(),
            }
            | {"recibido": generator.random.choice(arrival_times)}
            for file_id in range(90)
        ],
        "log_auditoria": generator.ledger(),
        "respuestas": generator.answers(),
    }


_COLUMNS = {
    **{spec.name: ["fila", "lote", *spec.columns] for spec in shop.TABLES},
    "diccionario_datos": ["fila", *DICTIONARY_TYPES],
    "archivos_pedidos": ["archivo_id", "archivo", "recibido", "contenido"],
    "log_auditoria": [
        *["fila", "ejecucion", "anotado", "tabla", "regla", "campo_evaluado"],
        *["total_recibidos", "pasan_a_calidad"],
    ],
    "respuestas": ["respuesta_id", "emitida", "pregunta", "consulta_sql", "respuesta"],
}
_NON_STRING_TYPES = {
    **dict.fromkeys(["fila", "archivo_id", "respuesta_id"], pa.int64()),
    **dict.fromkeys(["total_recibidos", "pasan_a_calidad"], pa.int64()),
    **dict.fromkeys(["recibido", "anotado", "emitida"], pa.timestamp("us")),
    "lote": pa.date32(),
    "retencion_dias": pa.int32(),
}


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    schema = pa.schema(
        (column, _NON_STRING_TYPES.get(column, pa.string()))
        for column in _COLUMNS[name]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all nine extracts to ``folder`` as Parquet; any missing from ``tables`` are empty."""
    for name in _COLUMNS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
