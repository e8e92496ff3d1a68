"""Column names shared by the whole library.

The names follow the plants' Spanish terms: fecha (date), producto (product), cantidad (quantity),
rechazada (rejected pieces), maquina (machine), operador (worker) and origen (source).
"""

RAW_FIELDS = ("fecha", "producto", "cantidad", "rechazada", "maquina", "operador")
RECORD_COLUMNS = ("fecha", "producto", "cantidad", "maquina", "operador")
MASTER_COLUMNS = (*RECORD_COLUMNS, "origen")
# Sort keys include every master column, so that a skewed date or worker can span many partitions.
BY_DATE = MASTER_COLUMNS
BY_DATE_AND_MACHINE = ("fecha", "origen", "maquina", "operador", "producto", "cantidad")
BY_WORKER = ("operador", "maquina", "origen", "producto", "fecha", "cantidad")

RECORD_SCHEMA = (
    "fecha string, producto string, cantidad bigint, maquina string, operador string"
)
MASTER_SCHEMA = f"{RECORD_SCHEMA}, origen string"

# A report covers one plant for one day; it may be delivered several times.
REPORT_KEY = ("layout", "report_id")
DELIVERY_KEY = (*REPORT_KEY, "received_at")
BY_LINE = ("report_id", "layout", "received_at", "line_no")

# Sources are labelled with the month that they are filed under.
MONTH_LABELS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
FIRST_QUARTER = MONTH_LABELS[:3]
