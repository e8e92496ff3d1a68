-- The header of each field in each layout, and the one that may stand in for it.
SELECT * FROM (VALUES
    ('A', 'fecha', 'Fecha', NULL),
    ('A', 'producto', 'Producto', NULL),
    ('A', 'cantidad', 'Cantidad', NULL),
    ('A', 'maquina', 'Maquina', NULL),
    ('A', 'operador', 'Operador', NULL),
    ('B', 'fecha', 'Dia de Produccion', 'Fecha'),
    ('B', 'producto', 'Item', 'Producto'),
    ('B', 'cantidad', 'Qty', 'Cantidad'),
    ('B', 'maquina', 'Machine_ID', 'Maquina'),
    ('B', 'operador', 'Responsable', 'Operador'),
    ('C', 'fecha', 'FECHA', 'Fecha'),
    ('C', 'producto', 'PRODUCTO', 'Producto'),
    ('C', 'cantidad', 'CANT_APROBADA', NULL),
    ('C', 'rechazada', 'CANT_RECHAZADA', NULL),
    ('C', 'maquina', 'MAQUINA', 'Maquina'),
    ('C', 'operador', 'OPERADOR', 'Operador')
) AS headers (layout, field, required, stand_in)
