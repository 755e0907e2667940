"""Build small cell grids for tests: ``{(row, col): value}`` per sheet, strings as text cells."""

from __future__ import annotations

CELL_SCHEMA = (
    "file_id string, file_rank bigint, sheet_idx int, sheet string, n_cols int, row int, col int, "
    "text string, num double, kind string"
)


def cells_df(spark, workbooks):
    """``workbooks``: list of ``(file_id, file_rank, [(sheet_name, {(row, col): value}), ...])``."""
    rows = []
    for file_id, rank, sheets in workbooks:
        for idx, (name, grid) in enumerate(sheets):
            width = 1 + max(c for _, c in grid) if grid else 0
            for (r, c), v in sorted(grid.items()):
                if isinstance(v, str):
                    rows.append((file_id, rank, idx, name, width, r, c, v, None, "text"))
                else:
                    rows.append((file_id, rank, idx, name, width, r, c, None, float(v), "number"))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def files_df(spark, pairs):
    return spark.createDataFrame(pairs, "file_id string, file_rank bigint")


SMALL = "субъектам малого предпринимательства"
MEDIUM = "субъектам среднего предпринимательства"
NAT = "в национальной валюте"
FOR = "в иностранной валюте"

AGRI_GRID = {
    (4, 1): "за январь 2024", (4, 5): "за февраль 2024", (4, 7): "за январь-февраль 2024",
    (5, 1): SMALL, (5, 3): MEDIUM, (5, 5): SMALL, (5, 7): SMALL,
    (6, 1): NAT, (6, 2): FOR, (6, 3): NAT, (6, 4): FOR, (6, 5): NAT, (6, 6): FOR, (6, 7): NAT,
    (7, 0): "Сельское хозяйство", (7, 1): "1 234,5", (7, 2): 10, (7, 4): "-", (7, 5): 200.126, (7, 6): 5, (7, 7): 999,
}

INDUSTRY_GRID = {
    (3, 0): "Отрасли экономики", (3, 1): "01.24", (3, 3): "02.24*", (3, 5): "за 2024",
    (4, 1): "Количество", (4, 2): "Сумма", (4, 3): "Сумма", (4, 5): "Сумма",
    (5, 0): "2. Обрабатывающая промышленность", (5, 1): 7, (5, 2): 100.5, (5, 3): 110, (5, 4): 999, (5, 5): 210.5,
    (6, 0): "Транспорт и складирование", (6, 1): 3, (6, 2): "-", (6, 3): 40, (6, 4): 999, (6, 5): 40,
    (7, 0): "Строительство", (7, 1): 1, (7, 2): 5, (7, 3): 6, (7, 4): 999, (7, 5): 11,
}

TOTAL_ISSUED_GRID = {
    (0, 0): "Кредиты банковского сектора экономике",
    (3, 1): "12.24", (3, 4): "01.25*",
    (5, 0): "Всего кредиты выданные", (5, 1): 999, (5, 2): 100, (5, 3): 20, (5, 4): 999, (5, 5): 110,
    (6, 0): "субъектам малого предпринимательства", (6, 1): 999, (6, 2): 30, (6, 3): 5, (6, 4): 999, (6, 5): 33,
    (6, 6): 6,
}

TOTAL_RATES_GRID = {
    (0, 0): "Ставки вознаграждения",
    (3, 1): "12.24", (3, 3): "01.25",
    (4, 1): "в нац. валюте", (4, 2): "в ин. валюте", (4, 3): "в ин. валюте", (4, 4): "в нац. валюте",
    (5, 0): "По всем кредитам", (5, 1): 19.5, (5, 2): 7, (5, 3): 6.5, (5, 4): 20, (5, 7): 18, (5, 8): 6,
}
