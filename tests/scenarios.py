"""Two small source datasets. All people, ID numbers and malformed documents are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from caseloom.model import vocabulary as names

ATTRIBUTE_TYPES = (
    "Tipo de beneficio",
    "Resultado: Libertad condicional",
    "Resultado: Salidas transitorias",
    "Resultado: N/A",
    "Fecha del acta",
    "Fecha de salida SPB",
    "Número del acta",
    "Informe",
    "Reiteratorio",
    "Expediente",
    "Audiencia",
    None,
)


def catalog(collection: str, prefix: str, labels, **extra_columns) -> list[dict]:
    """Build lookup rows with IDs `<prefix>0`, `<prefix>1`, ...; each extra column is a list."""
    return [
        {"_id": f"{prefix}{n}", "coleccion": collection, "nombre": label}
        | {column: values[n] for column, values in extra_columns.items()}
        for n, label in enumerate(labels)
    ]


def element(
    element_id: str | None, type_id: str | None, detail=None, date_text=None
) -> dict:
    return {"_id": element_id, "tipo": type_id, "detalle": detail, "fecha": date_text}


def build_three_request_scenario() -> dict[str, list[dict]]:
    """Build a dataset small enough to compute the expected marts by hand."""

    def make_request(
        request_id: str,
        area_id: str,
        type_id: str,
        received_at: datetime,
        person_ids: list[str],
    ) -> dict:
        fields = {
            "area": area_id,
            "tipo": type_id,
            "fechaIngreso": received_at,
            "afectadas": person_ids,
        }
        return {"_id": request_id, "usuario": "U1", "updatedAt": received_at, **fields}

    def make_person(
        person_id: str, age: str, id_type: str, gender_id: str | None
    ) -> dict:
        demographics = {"edad": age, "generoId": gender_id}
        return {
            "_id": person_id,
            "tipoIdentificacionId": id_type,
            "infoDemografica": demographics,
        }

    def make_entry(
        entry_id: str,
        request_id: str,
        user_id: str,
        timestamp: datetime | None,
        *attributes: tuple,
    ) -> dict:
        metadata = [
            element(f"{entry_id}-{n}", *attribute)
            for n, attribute in enumerate(attributes)
        ]
        return {
            "_id": entry_id,
            "peticion": request_id,
            "usuario": user_id,
            "fecha": timestamp,
            "metadatos": metadata,
        }

    application_attributes = [("m0", "Libertad condicional"), ("m0",), ("m6", "17")]
    decision_attributes = [
        ("m1", "Favorable"),
        ("m4", None, "2024-01-31T23:00:00-03:00"),
    ]
    return {
        "areas": [
            {"_id": "A0", "nombre": names.BENEFIT_PARENT_AREAS[0]},
            {"_id": "A1", "nombre": "Mesa", "parent": "A0"},
            {"_id": "A2", "nombre": names.INTERVENTION_AREA},
        ],
        "usuarios": [
            {"_id": "U1", "nombre": "Ana", "apellido": "Paz", "area": "A1"},
            {"_id": "U2", "nombre": "Leo", "area": "A2"},
        ],
        "catalogos": [
            *catalog("tipometadatos", "m", ATTRIBUTE_TYPES),
            *catalog("tipopeticions", "T", ["Salud", "Turno"], tipo=[None, "T0"]),
            *catalog("tipoidentificacions", "I", ["DNI"]),
            *catalog("generos", "G", ["X"]),
            *catalog("entidadjuridicas", "J", ["Juzgado 1 - Azul"]),
        ],
        "peticions": [
            make_request("r1", "A1", "T1", datetime(2024, 1, 10), ["p1"]),
            make_request("r2", "A2", "T1", datetime(2023, 5, 2), ["p2", "p3"]),
            make_request("r3", "A2", "T0", datetime(2023, 5, 1), ["p3"]),
        ],
        "personaafectadas": [
            make_person("p1", "6", "I0", "G0"),
            make_person("p2", "8 meses", "I9", "G0"),
            make_person("p3", "51", "I0", None),
        ],
        "avances": [
            make_entry(
                "v1", "r1", "U2", datetime(2024, 1, 11), *application_attributes
            ),
            make_entry("v2", "r1", "U1", datetime(2024, 2, 1), *decision_attributes),
            make_entry(
                "v3", "r2", "U2", datetime(2023, 6, 1), ("m7", "Unidad 9"), ("m8",)
            ),
            make_entry("v4", "r2", "U1", None),
        ],
    }


class MessyDataGenerator:
    """Generate random low-cardinality documents, so ties, nulls and collisions are common.

    A third of foreign keys reference one row, and sequence order is independent of run date.
    """

    REQUESTS, ENTRIES, PEOPLE = 120, 500, 60

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.makers = {
            "peticions": ("r", self.REQUESTS, self.request),
            "avances": ("v", self.ENTRIES, self.entry),
            "personaafectadas": ("p", self.PEOPLE, self.affected),
            "personaresponsables": ("p", self.PEOPLE, self.responsible),
            "solicitantes": ("s", 12, self.applicant),
        }

    def collections(self) -> dict[str, list[dict]]:
        base_collections = {
            name: [{"_id": f"{prefix}{n}", **factory()} for n in range(count)]
            for name, (prefix, count, factory) in self.makers.items()
        }
        change_feeds = {"relecturas": self.readings(), "parches": self.patches()}
        return base_collections | change_feeds | self.lookups()

    def pick(self, *values):
        return self.random.choice(values)

    def id(self, prefix: str, count: int) -> str | None:
        if self.random.random() < 0.1:
            return self.pick(None, "", "gone")
        return prefix + str(
            0 if self.random.random() < 1 / 3 else self.random.randrange(count)
        )

    def several(self, factory) -> list | None:
        size = self.pick(None, 0, 1, 1, 1, 2, 3, 5)
        return None if size is None else [factory() for _ in range(size)]

    def time(self) -> datetime | None:
        days = self.pick(-400, -1, 0, 0, 0, 2, 30, 57, 365, 366, 440, 520, 521, 610)
        seconds = self.pick(0, 0, 0.000001, 300, 300.5, 600, 1800, 3600.25)
        timestamp = datetime(2023, 5, 2) + timedelta(days=days, seconds=seconds)
        return self.pick(None, *[timestamp] * 9)

    def stamps(self) -> dict:
        update_times = [datetime(2025, 1, 1, hour) for hour in (1, 1, 2, 2, 3)]
        return {"createdAt": self.time(), "updatedAt": self.pick(None, *update_times)}

    def text(self, *common_values: str) -> str | None:
        edge_cases = [None, "", " ", "NaN", "NaT", "nan", 'dijo "sí"\n\\ 😀', "Peña"]
        return self.pick(
            *(common_values if self.random.random() < 0.75 else edge_cases)
        )

    def day_text(self) -> str | None:
        valid_dates = [
            "2024-03-01",
            "2024-01-31T23:00:00-03:00",
            "2023-12-05 10:30",
            "20240301",
        ]
        return self.text(
            *valid_dates, "2023-02-30", "2024-5-7", " 2024-03-01", "2024-03-01T24:00"
        )

    def element(self) -> dict:
        detail = self.text("Libertad condicional", "N/A", "Favorable", "Desfavorable")
        element_id = self.pick(None, *[f"e{self.random.randrange(600)}"] * 9)
        return element(
            element_id, self.id("m", len(ATTRIBUTE_TYPES)), detail, self.day_text()
        )

    def request(self) -> dict:
        place = self.text(
            "Unidad 1", "unidad  1", "Unidad 7", "Unidd 12", "PEÑA", "U", "Alcaidía"
        )
        return {
            "numero": self.pick(None, 17, 18),
            "caratula": self.text("pedido de traslado", "Atención médica"),
            "fecha": self.day_text(),
            "hora": self.text("9:5", " 23:59:59\t", "24:00", "10:00:60", "15h"),
            "fechaIngreso": self.time(),
            "fechaUltimoAvance": self.time(),
            "urgencia": self.text("Alta", "ALTA", "alta ", "Baja"),
            "estado": self.id("E", 5),
            "area": self.id("A", 10),
            "canal": self.id("C", 3),
            "tipo": self.id("T", 4),
            "solicitante": self.id("s", 12),
            "usuario": self.id("U", 6),
            "lugar": self.pick(None, *[{"tipo": self.id("L", 2), "nombre": place}] * 9),
            "afectadas": self.several(lambda: self.id("p", self.PEOPLE + 5)),
            "responsables": self.pick(
                None, self.several(lambda: self.id("p", self.PEOPLE + 5))
            ),
            "metadatos": self.several(self.element),
            **self.stamps(),
        }

    def entry(self) -> dict:
        return {
            "peticion": self.id("r", self.REQUESTS - 20),
            "usuario": self.id("U", 6),
            "estado": self.id("E", 5),
            "fecha": self.time(),
            "descripcion": self.text(
                "Se recibe el informe médico", "Se eleva el informe"
            ),
            "metadatos": self.several(self.element),
        }

    def named(self) -> dict:
        id_number = self.random.randrange(40)
        return {
            "identificacion": self.text(
                f"1.{id_number}", f"N-01{id_number}", "7", "0", "s/d"
            ),
            "nombre": self.text("Ana", " ANA", "Leo", "NN"),
            "apellido": self.text("Paz", "Ñú"),
            **self.stamps(),
        }

    def affected(self) -> dict:
        ages = [str(age) for age in (6, 7, 12, 13, 17, 18, 19, 25, 26, 50, 51, 2**31)]
        street = self.text("C 1", "C 2", "S/N")
        address = {"localidad": self.text("Azul", "azul "), "direccion": street}
        demographics = {
            "generoId": self.id("G", 3),
            "edad": self.text(*ages, "8 meses", "12\n", "１８"),
        }
        return self.named() | {
            "tipoIdentificacionId": self.id("I", 2),
            "domicilio": self.pick(None, address, address, address),
            "infoDemografica": self.pick(
                None, demographics, demographics, demographics
            ),
        }

    def responsible(self) -> dict:
        flags = {
            name: self.pick(None, True, False) for name in ("enActividad", "enServicio")
        }
        return self.named() | flags | {"agrupamiento": self.id("K", 3)}

    def applicant(self) -> dict:
        applicant_type = self.text("Particular", "Organismo")
        return {
            "__t": applicant_type,
            "entidadJuridicaId": self.id("J", 5),
            **self.stamps(),
        }

    def raw(self, document: dict) -> str | None:
        def format_timestamp(value: datetime) -> str:
            with_offset = (value - timedelta(hours=3)).isoformat() + "-03:00"
            return self.pick(
                value.isoformat(),
                value.isoformat() + "Z",
                with_offset,
                with_offset,
                "NaT",
            )

        fields = {
            k: v for k, v in document.items() if v is not None or self.pick(True, False)
        }
        payload = json.dumps(fields, default=format_timestamp, separators=(",", ":"))
        return self.pick(None, payload[:-9], "[]", payload + "{}", *[payload] * 40)

    def delivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def readings(self) -> list[dict]:
        rows = []
        for seq in range(400):
            collection = self.pick("peticions", *self.makers)
            prefix, count, factory = self.makers[collection]
            doc_id = self.id(prefix, count + 5) or None
            extra_fields = self.pick(
                {}, {"Urgencia": "x", "__v": 1.5}, {"deletedAt": self.time()}
            )
            raw_id = self.pick(doc_id, doc_id and {"$oid": doc_id})
            rows.append(
                {
                    "seq": 3 * seq,
                    "corrida": date(2025, 3, self.pick(3, 4, 5)),
                    "coleccion": self.pick("otras", *[collection] * 40),
                    "doc": self.raw({"_id": raw_id, **factory(), **extra_fields}),
                }
            )
        return self.delivered(rows)

    def patches(self) -> list[dict]:
        def make_patch() -> dict:
            values = [None, True, 7, "7", "", "ñ\n", [1, "a"], {"z": 1, "a": None}]
            fields = self.random.sample(
                ["edad", "Edad", "observación", "a.b"], self.pick(0, 1, 3)
            )
            key = self.pick(5, *[self.id("F", 20)] * 20)
            return {"id_unico": key} | {name: self.pick(*values) for name in fields}

        return self.delivered(
            [{"seq": seq, "doc": self.raw(make_patch())} for seq in range(150)]
        )

    def lookups(self) -> dict[str, list[dict]]:
        first_parent, second_parent = names.BENEFIT_PARENT_AREAS
        intervention_area = names.INTERVENTION_AREA
        area_names = [
            intervention_area,
            first_parent,
            second_parent,
            "Mesa",
            "Mesa",
            None,
            intervention_area,
            "a",
            "b",
            "c",
        ]
        parent_ids = ["A1", None, "gone", "A2", "A3", "A1", "A7", "A8", "A7", "A9"]
        states = ["En trámite", *names.CLOSED_STATES, None, "En trámite"]
        courts = ["J 1 - Azul", "a - b - c", "sin guion", None, "J 2 -  Azul "]
        date_flags = [self.pick(None, True, False) for _ in ATTRIBUTE_TYPES]
        units = [("Unidad 1", "Norte"), *[("Unidad 1", "Sur")] * 2, ("Unidad 2", None)]
        units += [
            ("Alcaidía", None),
            ("Peña", "Este"),
            ("Ua", "Oeste"),
            (None, "Norte"),
        ]
        return {
            "areas": [
                {"_id": f"A{n}", "nombre": area_names[n], "parent": parent_ids[n]}
                for n in range(10)
            ],
            "usuarios": [
                {"_id": f"U{n}", "area": self.id("A", 10), **self.named()}
                for n in range(6)
            ],
            "unidades": [
                {"nombre": name, "complejo": complex_name}
                for name, complex_name in units
            ],
            "catalogos": [
                *catalog("tipometadatos", "m", ATTRIBUTE_TYPES, tieneFecha=date_flags),
                *catalog("avanceestados", "E", states),
                *catalog("canals", "C", ["Correo", "Correo", None]),
                *catalog(
                    "tipopeticions",
                    "T",
                    ["b", "a", None, "b"],
                    tipo=["T1", None, "T1", "x"],
                ),
                *catalog("tipolugars", "L", ["Unidad", None]),
                *catalog("lugars", "L", ["Patio"], tipo=["L0"]),
                *catalog("tipoidentificacions", "I", ["DNI", None]),
                *catalog("generos", "G", ["X", "F", None]),
                *catalog("entidadjuridicas", "J", courts),
                *catalog(
                    "agrupamientos", "K", "abc", institucion_id=["N0", "N1", None]
                ),
                *catalog("institucions", "N", ["Servicio", None]),
            ],
        }
