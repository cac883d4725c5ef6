"""A small synthetic dataset of edge cases: ties, boundary values, nulls and duplicates.

All names, addresses and texts are fictitious, and many are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from caudal import schemas
from tests.helpers import write_dataset

NAN, INF = float("nan"), float("inf")
PERIODS = [date(year, month, 1) for year in (2024, 2025) for month in range(1, 12, 2)]
ZONES = [
    "PEÑA ALTA",
    "RÍO",
    "RÍO SECO",
    "NA",
    "A.B",
    *(f"VILLA {n} SUR" for n in range(35)),
]
UNMATCHED_ZONE_NAMES = [
    None,
    "",
    " \t",
    "SIN DATO",
    "VILLA",
    "SUR",
    "RIOS",
    "PEÑA ALTO",
    "EL RÍO",
    "PEA ALTA",
]
STATUSES = ["Nuevo", "En Seguimiento", "Atendido", "nuevo", "Atendido ", "", None]
TEXTS = [
    None,
    "",
    "NA",
    " padded ",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
    "💧" * 101,
    "#1",
]
ALIASES = [
    ("la peña", "PEÑA ALTA"),
    ("LA  PEÑA", "Río"),
    ("viejo", "medio"),
    ("medio", "río seco"),
    ("río", "RÍO"),
    ("gira a", "gira b"),
    ("gira b", "gira a"),
    ("entra", "gira a"),
    ("sin destino", None),
    (" ", "río"),
    ("villa 34 sur", "villa 33 sur"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def vary_spelling(name: str) -> str:
        decomposed = name.replace("Í", "I\u0301").replace("Ñ", "N\u0303")
        return choice(
            [name, name.lower(), f" {name}\t", name.replace(" ", "\u00a0 "), decomposed]
        )

    def sample_zone() -> str | None:
        name = choice(
            [
                ZONES[0],
                choice(ZONES),
                choice(ZONES),
                choice([*UNMATCHED_ZONE_NAMES, *dict(ALIASES)]),
            ]
        )
        return name and vary_spelling(name)

    def maybe_replace(value: object, *alternatives: object) -> object:
        return value if rng.random() < 0.85 else choice([None, *alternatives])

    def sample_volume(typical_value: float) -> float | None:
        return maybe_replace(typical_value, NAN, INF, -INF, -3.0, 0.0, -0.0)

    def sample_timestamp(day_offsets: list[int]) -> datetime:
        jitter = timedelta(
            microseconds=choice([0, 0, 0, 1, -1]), hours=choice([0, 0, 0, 2.5, 24, 72])
        )
        return datetime(2025, 3, 9) + timedelta(days=choice(day_offsets)) + jitter

    def sample_coordinates() -> dict:
        east, north = choice(
            [(0, 0), (0, 0), (-1000, 999), (2**31 - 300, -(2**31) + 300)]
        )
        offsets = [0, 0, 60, 80, 100, 101, -71, 200]
        return {
            "este_m": maybe_replace(east + choice(offsets)),
            "norte_m": maybe_replace(north + choice(offsets)),
        }

    def sample_contact() -> dict:
        return {
            "nombre": choice(["Ana Ñú", "", " josé ", "x" * 101]),
            "email": choice(["ana@example.com", "ANA@example.com ", "broken", ""]),
            "empresa": choice(TEXTS),
            "interes": choice([None, "", "  ", "Cotización", " COTIZACIÓN ", "Otro\t"]),
            "mensaje": choice(TEXTS),
            "status": choice(STATUSES),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    load_days = [0, 7, 114, 200]
    event_days = [-300, -60, -1, 0, 1, 3, 30, 60]
    return {
        "superficie": [
            {
                "alcaldia": name,
                "superficie_km2": maybe_replace(rng.uniform(0.5, 9), NAN, INF, 0.0),
                "vocacion_principal": maybe_replace(
                    choice(["Vivienda/Comercio", "Ávila/Bosque"]), ""
                ),
            }
            for name in [*ZONES, "río ", " ", "SIN NADA"]
        ],
        "demografico": add_duplicates(
            [
                {
                    name: maybe_replace(rng.randint(1, 900), 0)
                    for name in schemas.CENSUS.names
                }
                | {"alcaldia": vary_spelling(name)}
                for name in [*ZONES, *ZONES[:5], "ISLA", " "]
            ]
        ),
        "aliases": add_duplicates(
            [{"variante": name, "alcaldia": target} for name, target in ALIASES]
        ),
        "consumo": add_duplicates(
            [
                {
                    "id_lectura": i,
                    "id_toma": maybe_replace(meter_id := rng.randrange(60)),
                    "alcaldia": sample_zone(),
                    "uso": choice(["mixto", "Mixto", "unknown", None]),
                    "periodo": maybe_replace(choice(PERIODS), date(2025, 2, 15)),
                    "consumo_total": sample_volume(
                        0.0 if meter_id < 15 else choice([4.0, 5.0, 10.0, 20.25])
                    ),
                    "fecha_lectura": maybe_replace(sample_timestamp([0])),
                    "fecha_carga": sample_timestamp(load_days),
                    "observacion": choice(TEXTS),
                    **sample_coordinates(),
                }
                for i in range(1800)
            ]
        ),
        "reportes": add_duplicates(
            [
                {
                    "folio": i // 2 - 20,
                    "alcaldia": sample_zone(),
                    "tipo_falla": choice(
                        ["Fuga", " fúga\t", "Toma irregular", "Otra", None]
                    ),
                    "fecha_reporte": maybe_replace(sample_timestamp(event_days)),
                    "fecha_atencion": choice([None, sample_timestamp(event_days)]),
                    "fecha_carga": sample_timestamp(
                        load_days[:2] if i % 2 else load_days[2:]
                    ),
                    "descripcion": choice(TEXTS),
                    **sample_coordinates(),
                }
                for i in rng.sample(range(600), 400)
            ]
        ),
        "suministro": add_duplicates(
            [
                {
                    "id_entrega": i,
                    "alcaldia": sample_zone(),
                    "fuente": choice(["pozo", "acueducto", None]),
                    "periodo": maybe_replace(choice(PERIODS)),
                    "fecha_corte": sample_timestamp(load_days),
                    "volumen_m3": sample_volume(choice([5.0, 12.5, 25.0])),
                }
                for i in range(700)
            ]
        ),
        "reservoir_readings": add_duplicates(
            [
                {
                    "id": i,
                    "reservoir_id": rng.randrange(8),
                    "ts": maybe_replace(
                        datetime(choice([2020, 2021, 2022]), choice([2, 3, 4, 5]), 1)
                    ),
                    "stored_m3": sample_volume(choice([12.25, 50.0, 300.0])),
                    "capacity_m3": sample_volume(choice([100.0, 200.0])),
                }
                for i in range(200)
            ]
        ),
        "anomalias": [
            {
                "id": i,
                "alcaldia": choice([*ZONES[:20], "río", " ", "la peña"]),
                "poblacion": maybe_replace(100),
                "consumo_total": sample_volume(choice([0.25, 0.75, 1234.5])),
                "desviacion_consumo": sample_volume(
                    choice([0.125, 0.375, 500.0, 500.5, 7e4, -68.5])
                ),
                "es_anomalia": maybe_replace(True, False, False),
                "fecha_analisis": maybe_replace(
                    sample_timestamp([*event_days, 114, 200])
                ),
            }
            for i in range(300)
        ],
        "leads": [
            {
                "id": i,
                **sample_contact(),
                "fecha_registro": maybe_replace(sample_timestamp(event_days)),
            }
            for i in range(40)
        ],
        "lead_forms": add_duplicates(
            [
                {name: maybe_replace(value) for name, value in sample_contact().items()}
                | {"id_envio": i, "id": maybe_replace(rng.randrange(30, 70))}
                | {
                    "recibido_utc": maybe_replace(
                        sample_timestamp(event_days) + timedelta(hours=6)
                    )
                }
                for i in range(90)
            ]
        ),
        "status_changes": add_duplicates(
            [
                {
                    "seq": i,
                    "id": maybe_replace(choice([3, rng.randrange(80)])),
                    "nuevo_estatus": choice(STATUSES),
                    "fecha_cambio": maybe_replace(sample_timestamp(event_days)),
                }
                for i in range(250)
            ]
        ),
        "scenarios": [
            {
                "scenario": f"{tariff} at {capacity}",
                "tariff": tariff,
                "repair_capacity": capacity,
            }
            for tariff in (0.0, 19.5, -1.0, INF, NAN, None)
            for capacity in (0.0, 0.35, 1.0, 35.0, NAN, None)
        ],
    }


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    return write_dataset(folder, **generate_edge_case_tables(seed))
