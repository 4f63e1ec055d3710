"""Generate small synthetic source tables with a high density of edge cases.

Keys come from narrow ranges so that they collide, any optional value may be null, and text,
amounts, dates and payloads are deliberately malformed or extreme.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    "Peña y Cía. Ltda.",
    "PEÑA Y CÍA. LTDA.",
    "Pen\u0303a y Ci\u0301a. Ltda.",
    "Pena y Cia Ltda",
    "Pena y Cia Ltd",
    "Xena y Cia Ltda",
    " Peña y Cía. Ltda. ",
    'Imprenta "Sol", S.A.',
    "Imprenta Sool SA",
    "Imprenta\r\nSol\rS.A.\n",
    "back\\slash\\",
    "",
    " ",
    '"',
    '""',
    "null",
    "\\N",
    "#",
    "贸易行",
    "😀" * 150,
    "a" * 201,
    "a" * 202,
    "Ferretería Añil",
    "Ferreteria Anil",
]
MONTHS = [
    "Enero",
    "febrero",
    "MARZO",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Diciembre",
    "3",
    "07",
    "8",
    "0000000000000000000000011",
    "Julio ",
    "7\n",
    "Setiembre",
    "13",
    "0",
    "101",
    "9" * 30,
    "",
    "+5",
]
BANK_IDS = [
    "10-Ñ",
    "10-ñ  ",
    "10-N\u0303",
    "10-N",
    " 10-Ñ",
    "20-Á",
    "20-a",
    "30",
    "",
    "9" * 21,
]
AMOUNTS = [
    "0",
    "0.01",
    "-10.55",
    "10.55",
    "0.50",
    "1",
    "99.99",
    "100",
    "113",
    "1234.56",
    "3000",
    "25000",
    "24999.99",
    "49999.99",
    "50000",
    "60000",
    "499999.99",
    "500000",
    "1500000",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"not json",
    b"{}",
    b"null",
    b"[]",
    b"7",
    b'{"idcompra": 5, "totalFact": 6',
    b'{"idcompra": 5} and more',
    b'{"idcompra": 5},{"idcompra": 6}',
    b'[{"idcompra": 5}]',
    b"{'idcompra': 5}",
    b'{"idcompra": 5, "razonSocialProv": "\xff"}',
    b'{"IDCOMPRA": 5}',
    b' {"idcompra": 5, "extra": {"idcompra": [1]}}\n',
    b'{"idcompra": 99999999999999999999}',
    b'{"idcompra": 6, "totalFact": 0.123456789, "nitProv": {"a": 1}, "numfact": true}',
    b'{"idcompra": 5}], "x": [1',
    b'{"idcompra": 5}], "closed": true} garbage',
]
ACCOUNT_CODES = [
    "1",
    "1.2",
    "1.2.A",
    "1.2.a",
    "1.2.A ",
    "5.1.10",
    "5.1.1",
    "",
    ".5",
    "5..",
    "9" * 31,
]
USEFUL_LIVES = [4.0, 0.125, 2.5, 0.0, 100.0, 100.1, -1.0, 0.04]
CODE_LIST_NAMES = [
    "actividad",
    "af_cargo",
    "af_area",
    "af_laboral",
    "af_nacionalidades",
]


class _ValueGenerator(random.Random):
    def maybe(self, choices):
        return None if self.random() < 0.07 else self.choice(choices)

    def day(self):
        if self.random() < 0.03:
            return self.choice([date(2021, 1, 1), date(2024, 2, 29), date(1500, 3, 1)])
        days = self.maybe(range(0, 420, 3))
        return None if days is None else date(2024, 12, 1) + timedelta(days)

    def moment(self):
        offset = timedelta(
            days=self.randrange(0, 420, 7), microseconds=self.choice([0, 0, 1])
        )
        return datetime(2025, 1, 1) + offset - timedelta(days=28)

    def nit(self):
        return 100 if self.random() < 0.33 else self.maybe(range(100, 125))

    def outlet(self):
        return 1 if self.random() < 0.33 else self.maybe(range(22))

    def amounts(self, *columns):
        return {
            column: self.maybe(AMOUNTS[: self.choice([9, 12, 19])])
            for column in columns
        }

    def states(self, key_column, ids, make_row):
        """Generate up to three versions per ID, with some exact duplicates, in random order."""
        rows = []
        for record_id in ids:
            for updated_at in sorted(
                {self.moment() for _ in range(self.choice([1, 1, 2, 3]))}
            ):
                rows += [
                    {**make_row(), key_column: record_id, "updated_at": updated_at}
                ] * self.choice([1, 1, 1, 2])
        self.shuffle(rows)
        return rows

    def invoice(self):
        return {
            "idpuntoventa": self.outlet(),
            "nitprov": self.nit(),
            "razonsocialprov": self.maybe(NAMES),
            "numfact": self.maybe(range(1, 6)),
        }

    def payload(self):
        if self.random() < 0.15:
            return self.choice(MALFORMED_PAYLOADS)
        fields = {
            "idcompra": self.maybe([*range(380, 470), "7", 7.5]),
            "idPuntoVenta": self.outlet(),
            "nitProv": self.maybe([100, 100, 101, 102, 2**62, "100"]),
            "razonSocialProv": self.maybe(NAMES),
            "numfact": self.maybe(range(1, 6)),
            "fechaProv": self.maybe(
                [str(self.day())] * 9
                + ["2025-02-30", "2025-2-3", "03/02/2025", "2025-02-03 ", ""]
            ),
            "totalFact": self.maybe(
                [50000, 50000.0, 49999.99, 6e4, 0.1, -10.55, 0, 113, "113"]
            ),
            "importeNeto": self.maybe([0.1, 0.2, 100]),
            "creditoFiscal": self.maybe([13, 0.013]),
        }
        return json.dumps(fields, ensure_ascii=self.random() < 0.5)


def generate_edge_case_tables(seed):
    """Generate rows for all source tables. The output is deterministic for a given seed."""
    gen = _ValueGenerator(seed)
    max_amount = Decimal("9999999999999999.99")

    def make_purchase():
        amount_columns = (
            "totalfact",
            "totalice",
            "importexecto",
            "importeneto",
            "creditofiscal",
            "descuentos",
        )
        return {
            **gen.invoice(),
            **gen.amounts(*amount_columns),
            "fechaprov": gen.day(),
            "idcuenta": gen.maybe(range(16)),
        }

    def make_sale():
        return {
            **gen.amounts("importetotal", "debitofiscal"),
            "fechacliente": gen.day(),
            "idpuntoventa": gen.outlet(),
            "idresponsable": gen.maybe(range(8)),
            "numfact": gen.maybe([*range(1, 6), *range(-3, 60), 2**62]),
            "nitcliente": gen.maybe([0, 100, 101]),
        }

    def make_payment():
        return {
            **gen.amounts("monto_percibido"),
            "fecha": gen.maybe([gen.moment() + timedelta(days=4)]),
            "idempresa": gen.maybe(range(12)),
            "nit_entidad_financiera": gen.maybe(BANK_IDS),
            "tipo_transaccion": gen.maybe(
                ["COMPRA", "compra", "Venta", "COMPRA ", "TRANSFERENCIA"]
            ),
            "forma_pago": gen.maybe(["CHEQUE", "cheque", "DEPÓSITO EN CUENTA", ""]),
            "excluido": gen.maybe([0, 0, 1, 2]),
            "nit_contraparte": gen.maybe([100, 100, 101]),
            "numfact": gen.maybe([None, *range(1, 6)]),
        }

    def make_followup():
        amount_columns = (
            "ventas",
            "compras",
            "iva",
            "it",
            "saldoiva",
            "saldoiue",
            "comision",
            "total",
            "pago",
        )
        return {
            **gen.amounts(*amount_columns),
            "ano": gen.maybe(
                [2025] * 8 + [2024] * 4 + [2026, 2021, 999, 10000, -1, 2**31 - 1]
            ),
            "mes": gen.maybe(MONTHS),
            "idempresa": gen.maybe(range(8)),
            "idresponsable": gen.maybe(range(30)),
            "cancelado": gen.maybe([0, 1, 1, 2]),
            "created_at": gen.maybe([gen.moment()]),
        }

    def make_company():
        return {
            "razonsocial": gen.maybe(["Alfa", "Alfa", "ALFA", "a" * 201]),
            "nit": gen.maybe([*range(112, 124), 500]),
            "direccionfiscal": gen.maybe(["Calle 1", "Calle 1", "é" * 151]),
            "actividad": gen.maybe(["Comercio", "", None]),
            "mescierre": gen.maybe(MONTHS),
            "idactividades": gen.maybe([[], [5, 1, 5], [None, 10], [999, 2], [15, 20]]),
        }

    def make_person():
        text_fields = {
            name: gen.maybe([None, *NAMES])
            for name in ("paterno", "materno", "nombre", "ci")
        }
        code_fields = {
            name: gen.maybe(range(22))
            for name in ("cargo", "area", "relacionlab", "nacionalidad")
        }
        return {
            **text_fields,
            **code_fields,
            **gen.amounts("salario"),
            "fullname": gen.choice([None, "Ana", ""]),
        }

    def make_asset():
        return {
            **gen.amounts("costo"),
            "idcuenta": gen.maybe(range(16)),
            "unidad": gen.maybe(["Taller", "TALLER"]),
            "estado_fisico": gen.maybe(["Bueno", ""]),
            "fecha_alta": gen.day(),
        }

    codes = [
        {"lista": CODE_LIST_NAMES[n % 5], "nombre": gen.maybe(NAMES)}
        for n in range(1, 21)
    ]
    banks = [
        {
            "lista": "entidad",
            "nit": nit,
            "nombre": gen.maybe(NAMES),
            "sigla": gen.maybe(NAMES),
        }
        for nit in ["10-Ñ", "10-ñ ", "20-A", "30", None, None, "9" * 21]
    ]
    depreciation_terms = [
        {
            "lista": "af_cuentas",
            "codigo": code,
            "vidautil": gen.maybe(USEFUL_LIVES),
            "pdep": gen.maybe(USEFUL_LIVES),
        }
        for code in [*ACCOUNT_CODES, None]
    ]
    return {
        "compra": gen.states("idcompra", [-5, *range(420), 2**53 + 1], make_purchase),
        "compraestandar": [
            {**gen.invoice(), **gen.amounts("totalfact")} for _ in range(60)
        ],
        "ventaestandar": [make_sale() for _ in range(300)]
        + [{**make_sale(), "importetotal": max_amount}] * 2,
        "bancarizacion_detalle": gen.states("iddetalle", range(-2, 150), make_payment),
        "seguimiento": gen.states("idsgto", range(-2, 200), make_followup),
        "empresa": gen.states("idempresa", range(2, 14), make_company),
        "puntoventa": [{"idempresa": 2}]
        + [{"idempresa": gen.maybe(range(1, 15))} for _ in range(19)],
        "persona": [
            {**make_person(), "idpersona": person_id} for person_id in range(2, 25)
        ],
        "activos": [make_asset() for _ in range(80)],
        "cuenta": [
            {"cod": code, "nombre": gen.maybe(NAMES)}
            for code in [*ACCOUNT_CODES, "1.2", None]
        ],
        "catalogo": codes + banks + depreciation_terms,
        "mensajes_compra": [
            {
                "particion": n % 3,
                "posicion": n // 3,
                "enviado": gen.moment(),
                "payload": gen.payload(),
            }
            for n in range(400)
        ],
        "extracto_bancario": [make_payment() for _ in range(80)],
    }
