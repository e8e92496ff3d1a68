"""Report layouts. Layouts are declarative, so a new report format needs no new code."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftledger.functions.csv_text import CsvDialect
from shiftledger.schema import RAW_FIELDS, RECORD_COLUMNS


@dataclass(frozen=True, eq=False)
class Layout:
    """File format specification for one type of report.

    Attributes:
        name: The layout's identifier in the register.
        headers: Mapping from raw field to source column header. A layout that includes `rechazada`
            reports approved pieces as `cantidad`, and its net output is the difference of the two.
        delimiter: The field delimiter.
        preamble_lines: Number of physical lines to skip before the header, including blank ones.
        date_hint: A date format such as "M/D/Y" to try before the default formats.
    """

    name: str
    headers: Mapping[str, str]
    delimiter: str = ","
    preamble_lines: int = 0
    date_hint: str | None = None

    def __post_init__(self) -> None:
        if not set(RECORD_COLUMNS) <= set(self.headers) <= set(RAW_FIELDS):
            raise ValueError(
                f"headers must cover {RECORD_COLUMNS} and may add only 'rechazada'"
            )
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter in '"\r\n'
        ):
            raise ValueError(
                "the delimiter is one character: no letter, digit, quote or line end"
            )
        if self.preamble_lines < 0:
            raise ValueError("preamble_lines must not be negative")

    @property
    def reports_rejects(self) -> bool:
        return "rechazada" in self.headers

    def accepted_headers(self, field: str) -> tuple[str, ...]:
        """Return the layout's header for `field`, then the standard header as a fallback if allowed.

        Approved and rejected counts have no fallback: under the standard header, an approved count
        would be indistinguishable from net output.
        """
        layout_header = self.headers[field]
        standard_header = field.capitalize()
        is_count = self.reports_rejects and field in ("cantidad", "rechazada")
        return (
            (layout_header,)
            if is_count or layout_header == standard_header
            else (layout_header, standard_header)
        )


LAYOUT_A = Layout(
    name="A",
    headers={
        "fecha": "Fecha",
        "producto": "Producto",
        "cantidad": "Cantidad",
        "maquina": "Maquina",
        "operador": "Operador",
    },
)
LAYOUT_B = Layout(
    name="B",
    headers={
        "fecha": "Dia de Produccion",
        "producto": "Item",
        "cantidad": "Qty",
        "maquina": "Machine_ID",
        "operador": "Responsable",
    },
    delimiter=";",
    date_hint="D/M/Y",
)
LAYOUT_C = Layout(
    name="C",
    headers={
        "fecha": "FECHA",
        "producto": "PRODUCTO",
        "cantidad": "CANT_APROBADA",
        "rechazada": "CANT_RECHAZADA",
        "maquina": "MAQUINA",
        "operador": "OPERADOR",
    },
    preamble_lines=3,
)
LAYOUTS = (LAYOUT_A, LAYOUT_B, LAYOUT_C)


def get_layout_setting(
    layouts: Sequence[Layout], getter: Callable[[Layout], object]
) -> Column:
    """Look up a setting by each row's `layout` column, returning null for an unknown layout."""
    entries = [
        F.lit(item) for layout in layouts for item in (layout.name, getter(layout))
    ]
    return F.try_element_at(F.create_map(*entries), "layout")


def get_csv_dialect(layouts: Sequence[Layout]) -> CsvDialect:
    """Return the CSV dialect for each row's layout."""
    return CsvDialect(get_layout_setting(layouts, lambda layout: layout.delimiter))
