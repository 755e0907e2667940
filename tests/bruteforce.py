"""Plain-Python versions of the marts, written rule by rule, for cross-checking the Spark plans."""

from __future__ import annotations

import calendar
import datetime as dt
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd

MONTHS = ["январь", "февраль", "март", "апрель", "май", "июнь", "июль", "август", "сентябрь", "октябрь", "ноябрь",
          "декабрь"]
AGRI_TITLE = "Кредиты банковского сектора субъектам предпринимательства"
AGRI_EXCLUDES = ("по видам экономической деятельности", "по расширенной классификации")
TOTAL_TITLE = "Кредиты банковского сектора экономике"


def r2(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def month_end(y: int, m: int):
    if not 1 <= m <= 12 or y < 1:
        return None
    return dt.date(y, m, calendar.monthrange(y, m)[1])


def named(label):
    m = re.search(r"за\s(\w+)\s(\d{4})", label or "")
    if not m or m.group(1).lower() not in MONTHS:
        return None
    return month_end(int(m.group(2)), MONTHS.index(m.group(1).lower()) + 1)


def clean_mm_yy(label):
    s = re.sub(r"[^0-9.]", "", label)
    m = re.fullmatch(r"([0-9]+)\.([0-9]{2})", s)
    return month_end(2000 + int(m.group(2)), int(m.group(1))) if m else None


def number_text(v: float) -> str:
    return repr(float(v))


def locale(text: str):
    s = text.replace(" ", "").replace(",", ".")
    if s in ("", "nan"):
        return 0.0
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None


def load(base: str):
    cells = pd.read_parquet(f"{base}/sheet_cells.parquet").drop_duplicates(["file_id", "sheet_idx", "row", "col"])
    landed = pd.read_parquet(f"{base}/landed_files.parquet")
    codes = pd.read_parquet(f"{base}/series_codes.parquet")
    return cells, landed, codes


def _grid(sheet: pd.DataFrame) -> dict:
    out = {}
    for r in sheet.itertuples():
        text = r.text if isinstance(r.text, str) else None
        num = None if text is not None or r.num is None or pd.isna(r.num) else float(r.num)
        if text is None and num is None:
            continue
        out[(int(r.row), int(r.col))] = (text, num)
    return out


def agri_file_facts(cells, landed, codes) -> dict:
    """``{(file_id, period, type): value}`` plus ranks."""
    files = landed[landed.title.apply(lambda t: AGRI_TITLE in t and not any(x in t for x in AGRI_EXCLUDES))]
    labels = {r.label: int(r.type) for r in codes[(codes.mart == "agri") & codes.label.notna()].itertuples()}
    out, ranks = {}, {}
    for f in files.itertuples():
        sheets = cells[(cells.file_id == f.file_id) & (cells.sheet == "Выдано")]
        if sheets.empty:
            continue
        idx = sheets.sheet_idx.min()
        sheet = sheets[sheets.sheet_idx == idx]
        width = int(sheet.n_cols.max())
        grid = _grid(sheet)
        hits = [r for (r, c), (t, _) in grid.items() if c == 0 and t is not None and "сельское" in t.lower()]
        if not hits:
            continue
        data_row = min(hits)
        levels = {}
        for row in (4, 5, 6):
            cur = None
            for c in range(width):
                if (row, c) in grid:
                    t, n = grid[(row, c)]
                    cur = t if t is not None else number_text(n)
                levels[(row, c)] = cur
        details = {}
        for c in range(1, width):
            own = any((row, c) in grid for row in (4, 5, 6))
            cell = grid.get((data_row, c))
            if not own and cell is None:
                continue
            if any(levels[(row, c)] is None for row in (4, 5, 6)):
                continue
            header = f"{levels[(4, c)].strip()} | {levels[(5, c)].strip()} {levels[(6, c)].strip()}"
            parts = header.split("|")
            if len(parts) != 2:
                continue
            period = named(parts[0].strip())
            t = labels.get(parts[1].strip())
            if period is None or t is None:
                continue
            if cell is None:
                value = 0.0
            elif cell[0] is None:
                value = cell[1]
            else:
                value = locale(cell[0])
            if value is None:
                continue
            details[(period, t)] = r2(value)
        totals = {}
        for (p, t), v in details.items():
            totals[p] = totals.get(p, Decimal(0)) + Decimal(repr(v))
        for (p, t), v in details.items():
            out[(f.file_id, p, t)] = v
        for p, s in totals.items():
            out[(f.file_id, p, 1)] = r2(float(s))
        ranks[f.file_id] = int(f.file_rank)
    return out, ranks


def agri_mart(cells, landed, codes) -> dict:
    facts, ranks = agri_file_facts(cells, landed, codes)
    best = {}
    for (fid, p, t), v in facts.items():
        key = (p, t)
        if key not in best or (ranks[fid], fid) < best[key][0]:
            best[key] = ((ranks[fid], fid), v)
    out = {(p, t, "month"): v for (p, t), (_, v) in best.items()}
    years = {}
    for (p, t), (_, v) in best.items():
        years.setdefault((p.year, t), {})[p.month] = v
    for (y, t), months in years.items():
        if len(months) == 12:
            out[(dt.date(y, 12, 31), t, "year")] = r2(float(sum(Decimal(repr(v)) for v in months.values())))
    return out


def strict_mm_yy(label):
    m = re.fullmatch(r"([0-9]+)\.([0-9]{2})", label)
    return month_end(2000 + int(m.group(2)), int(m.group(1))) if m else None


def total_mart(cells, landed, codes, notebook: bool = False, fan_out: bool = False) -> dict:
    """The total mart; ``notebook`` is the comparison run (strict periods, static rates, latest wins).

    With ``fan_out`` the rows before the choice among releases: ``{(file_id, col, TYPE): (PERIOD, amount, rate)}``.
    """
    files = landed[landed.title.apply(lambda t: TOTAL_TITLE in t)]
    series = codes[codes.mart == "total"]
    nat_types, for_types = {2, 4, 5, 6}, {3, 7, 8, 9}
    facts = []
    for f in files.itertuples():
        fc = cells[cells.file_id == f.file_id]
        names = fc.groupby("sheet_idx").sheet.first()
        issued = [i for i, s in names.items() if "выдано" in s.lower()]
        rates = [i for i, s in names.items() if "ставк" in s.lower()]
        if not issued or not rates:
            continue
        isheet, rsheet = fc[fc.sheet_idx == min(issued)], fc[fc.sheet_idx == min(rates)]
        iw, rw = int(isheet.n_cols.max()), int(rsheet.n_cols.max())
        ig, rg = _grid(isheet), _grid(rsheet)

        def first_row(keyword):
            rows = [r for (r, c), (t, _) in ig.items() if c == 0 and r >= 1 and t is not None
                    and keyword in t.lower().strip()]
            return min(rows) if rows else None

        def num_at(g, r, c):
            cell = g.get((r, c))
            return cell[1] if cell is not None and cell[0] is None else None

        heads = {}
        for (r, c), (t, _) in sorted(rg.items(), key=lambda kv: kv[0][1]):
            if r == 3 and t is not None:
                heads.setdefault(t.strip().replace("*", ""), c)
        for (r, c), (label, _) in ig.items():
            if r != 3 or c < 1 or label is None or "." not in label:
                continue
            period = strict_mm_yy(label) if notebook else clean_mm_yy(label)
            if period is None or c + 2 >= iw:
                continue
            rate_nat = rate_for = None
            if notebook:
                rows = [r for (r, cc), (t, _) in rg.items() if cc == 0 and r >= 1 and t is not None
                        and "по всем кредитам" in t.lower().strip()]
                if rows:
                    rate_nat, rate_for = num_at(rg, min(rows), 7), num_at(rg, min(rows), 8)
            else:
                rc = heads.get(label.strip().replace("*", ""))
                if rc is not None and rc + 1 < rw:
                    cur = rg.get((4, rc), (None, None))[0] or ""
                    a, b = num_at(rg, 5, rc), num_at(rg, 5, rc + 1)
                    rate_nat, rate_for = (a, b) if "нац" in cur.lower() else (b, a)
            amounts = {}
            for s in series.itertuples():
                if s.label is None or pd.isna(s.label):
                    continue
                kw = s.label.lower().strip()
                row = first_row(kw)
                col = c + 1 if s.currency == "nat" else c + 2
                if row is None:
                    amounts[int(s.type)] = 0.0 if int(s.type) in (2, 3) else None
                else:
                    amounts[int(s.type)] = num_at(ig, row, col)
            a2, a3 = amounts.get(2), amounts.get(3)
            amounts[1] = a2 + a3 if a2 is not None and a3 is not None else None
            for t, v in amounts.items():
                if v is None:
                    continue
                rate = rate_nat if t in nat_types else rate_for if t in for_types else None
                facts.append(((int(f.file_rank), f.file_id, c), period, t, v, rate))
    if fan_out:
        return {(order[1], order[2], t): (p, v, rate) for order, p, t, v, rate in facts}
    best = {}
    for order, p, t, v, rate in facts:
        better = order > best[(p, t)][0] if notebook and (p, t) in best else (p, t) not in best or order < best[(p, t)][0]
        if better:
            best[(p, t)] = (order, v, rate)
    return {(p, t): (v, rate) for (p, t), (_, v, rate) in best.items()}


INDUSTRY_TITLE = AGRI_TITLE + " по видам экономической деятельности"


def _prefix_period(name: str):
    m = re.match(r"([0-9]{2})\.([0-9]{2})(?![0-9])", name.split("_")[0])
    return month_end(2000 + int(m.group(2)), int(m.group(1))) if m else None


def _plain(text: str):
    s = text.strip()
    return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None


def industry_mart(cells, landed, codes, complete_years: bool = True, per_file: bool = False):
    """The industry mart; ``per_file`` gives ``(file facts, legacy year sums)`` before the choice."""
    files = landed[landed.title.apply(lambda t: INDUSTRY_TITLE in t)]
    labels = {r.label.lower(): int(r.type) for r in codes[(codes.mart == "industry") & codes.label.notna()].itertuples()}
    facts = []
    legacy = {}
    for f in files.itertuples():
        sheets = cells[(cells.file_id == f.file_id) & (cells.sheet == "Выдано")]
        if sheets.empty:
            continue
        sheet = sheets[sheets.sheet_idx == sheets.sheet_idx.min()]
        width = int(sheet.n_cols.max())
        grid = _grid(sheet)
        levels = {}
        for row in (3, 4):
            cur = None
            for c in range(width):
                if (row, c) in grid:
                    t, n = grid[(row, c)]
                    cur = t if t is not None else number_text(n)
                levels[(row, c)] = cur
        seen, names = {}, {}
        for c in range(width):
            a, b = levels[(3, c)], levels[(4, c)]
            base = f"col_{c}" if a is None or b is None else f"{a.strip()}_{b.strip()}"
            k = seen.get(base, -1) + 1
            seen[base] = k
            names[c] = base if k == 0 else f"{base}_{k}"
        rows = {}
        every = []
        dropped = False
        for (r, c), (t, n) in sorted(grid.items(), key=lambda kv: (kv[0][1], kv[0][0])):
            if r < 5 or c < 1:
                continue
            name = names[c]
            if not name.endswith("Сумма") or name.startswith("за"):
                continue
            label = grid.get((r, 0), (None, None))[0]
            if label is None:
                continue
            if t == "-":
                continue
            period = _prefix_period(name)
            if period is None:
                continue
            desc = re.sub(r"^\d+\.\s*", "", re.sub(r"\s+", " ", label.strip()))
            typ = labels.get(desc.lower())
            if typ is None:
                continue
            value = n if t is None else _plain(t)
            if value is None:
                dropped = True
                break
            rows.setdefault((typ, period), (desc, value))
            every.append((typ, re.sub(r"\s+", " ", label.strip()), period, value))
        if dropped:
            continue
        groups = {}
        for typ, lab, p, v in every:
            groups.setdefault((typ, lab, p.year), []).append((p.month, v))
        for (typ, lab, y), items in groups.items():
            if len({m for m, _ in items}) == 12:
                legacy[(f.file_id, typ, lab, dt.date(y, 12, 31))] = float(sum(Decimal(repr(v)) for _, v in items))
        years = {}
        for (typ, p), (desc, v) in rows.items():
            facts.append(((int(f.file_rank), f.file_id), typ, p, "month", v))
            years.setdefault((typ, p.year), []).append((p, desc, v))
        for (typ, y), items in years.items():
            if complete_years and len({p.month for p, _, _ in items}) != 12:
                continue
            total = float(sum(Decimal(repr(v)) for _, _, v in items))
            facts.append(((int(f.file_rank), f.file_id), typ, dt.date(y, 12, 31), "year", total))
    if per_file:
        return {(order[1], typ, p, pt): v for order, typ, p, pt, v in facts}, legacy
    best = {}
    for order, typ, p, pt, v in facts:
        if (typ, p, pt) not in best or order < best[(typ, p, pt)][0]:
            best[(typ, p, pt)] = (order, v)
    return {k: v for k, (_, v) in best.items()}


def period_labels(cells) -> dict:
    """``{(label, mode): period}`` for every text label of rows 3 and 4."""
    labels = cells[cells.row.isin([3, 4]) & (cells.kind == "text") & cells.text.notna()].text.unique()
    out = {}
    for label in labels:
        out[(label, "named")] = named(label)
        m = re.match(r"([0-9]{2})\.([0-9]{2})(?![0-9])", label)
        out[(label, "prefix")] = month_end(2000 + int(m.group(2)), int(m.group(1))) if m else None
        out[(label, "clean")] = clean_mm_yy(label)
        m = re.fullmatch(r"([0-9]+)\.([0-9]{2})", label)
        out[(label, "strict")] = month_end(2000 + int(m.group(2)), int(m.group(1))) if m else None
    return out


def label_codes(cells, landed, codes) -> dict:
    """``{raw label: (description, TYPE)}`` of industry row labels."""
    files = set(landed[landed.title.apply(lambda t: INDUSTRY_TITLE in t)].file_id)
    known = {r.label.lower(): int(r.type) for r in codes[(codes.mart == "industry") & codes.label.notna()].itertuples()}
    out = {}
    for fid in files:
        sheets = cells[(cells.file_id == fid) & (cells.sheet == "Выдано")]
        if sheets.empty:
            continue
        sheet = sheets[sheets.sheet_idx == sheets.sheet_idx.min()]
        for r in sheet[(sheet.row >= 5) & (sheet.col == 0) & (sheet.kind == "text") & sheet.text.notna()].itertuples():
            desc = re.sub(r"^\d+\.\s*", "", re.sub(r"\s+", " ", r.text.strip()))
            out[r.text] = (desc, known.get(desc.lower()))
    return out


def industry_names_and_cells(cells, landed):
    """``names {(file_id, col): (name, amount)}`` and ``unpivot {(file_id, row, col): (label, name, value)}``."""
    files = landed[landed.title.apply(lambda t: INDUSTRY_TITLE in t)]
    names_out, cells_out = {}, {}
    for f in files.itertuples():
        sheets = cells[(cells.file_id == f.file_id) & (cells.sheet == "Выдано")]
        if sheets.empty:
            continue
        sheet = sheets[sheets.sheet_idx == sheets.sheet_idx.min()]
        width = int(sheet.n_cols.max())
        grid = _grid(sheet)
        levels = {}
        for row in (3, 4):
            cur = None
            for c in range(width):
                if (row, c) in grid:
                    t, n = grid[(row, c)]
                    cur = t if t is not None else number_text(n)
                levels[(row, c)] = cur
        seen = {}
        for c in range(width):
            a, b = levels[(3, c)], levels[(4, c)]
            base = f"col_{c}" if a is None or b is None else f"{a.strip()}_{b.strip()}"
            k = seen.get(base, -1) + 1
            seen[base] = k
            name = base if k == 0 else f"{base}_{k}"
            names_out[(f.file_id, c)] = (name, name.endswith("Сумма") and not name.startswith("за"))
        for (r, c), (t, n) in grid.items():
            if r < 5 or c < 1 or not names_out[(f.file_id, c)][1]:
                continue
            label = grid.get((r, 0), (None, None))[0]
            if label is None or t == "-":
                continue
            value = n if t is None else _plain(t)
            if value is not None:
                cells_out[(f.file_id, r, c)] = (label, names_out[(f.file_id, c)][0], value)
    return names_out, cells_out


def _total_sheets(cells, file_id):
    fc = cells[cells.file_id == file_id]
    names = fc.groupby("sheet_idx").sheet.first()
    issued = [i for i, s in names.items() if "выдано" in s.lower()]
    rates = [i for i, s in names.items() if "ставк" in s.lower()]
    return fc, (min(issued) if issued else None), (min(rates) if rates else None)


def rate_pieces(cells, landed):
    """``period_rates {(file_id, col): (PERIOD, nat, for)}`` and ``static {file_id: (nat, for)}``."""
    files = landed[landed.title.apply(lambda t: TOTAL_TITLE in t)]
    periods, static = {}, {}
    for f in files.itertuples():
        fc, iss, rat = _total_sheets(cells, f.file_id)
        if rat is None:
            continue
        rsheet = fc[fc.sheet_idx == rat]
        rg, rw = _grid(rsheet), int(rsheet.n_cols.max())

        def num_at(r, c):
            cell = rg.get((r, c))
            return cell[1] if cell is not None and cell[0] is None else None

        rows = [r for (r, c), (t, _) in rg.items() if c == 0 and r >= 1 and t is not None
                and "по всем кредитам" in t.lower().strip()]
        static[f.file_id] = (num_at(min(rows), 7), num_at(min(rows), 8)) if rows else (None, None)
        if iss is None:
            continue
        isheet = fc[fc.sheet_idx == iss]
        ig, iw = _grid(isheet), int(isheet.n_cols.max())
        heads = {}
        for (r, c), (t, _) in sorted(rg.items(), key=lambda kv: kv[0][1]):
            if r == 3 and t is not None:
                heads.setdefault(t.strip().replace("*", ""), c)
        for (r, c), (label, _) in ig.items():
            if r != 3 or c < 1 or label is None or "." not in label:
                continue
            period = clean_mm_yy(label)
            if period is None or c + 2 >= iw:
                continue
            rc = heads.get(label.strip().replace("*", ""))
            nat = fore = None
            if rc is not None and rc + 1 < rw:
                cur = rg.get((4, rc), (None, None))[0] or ""
                a, b = num_at(5, rc), num_at(5, rc + 1)
                nat, fore = (a, b) if "нац" in cur.lower() else (b, a)
            periods[(f.file_id, c)] = (period, nat, fore)
    return periods, static


def _filled(grid, rows, width):
    levels = {}
    for row in rows:
        cur = None
        for c in range(width):
            if (row, c) in grid:
                t, n = grid[(row, c)]
                cur = t if t is not None else number_text(n)
            levels[(row, c)] = cur
    return levels


def layout_status(cells, landed) -> dict:
    """``{(mart, file_id): (status, n_periods)}``."""
    out = {}
    for f in landed.itertuples():
        t = f.title
        marts = []
        if AGRI_TITLE in t and not any(x in t for x in AGRI_EXCLUDES):
            marts.append("agri")
        if INDUSTRY_TITLE in t:
            marts.append("industry")
        if TOTAL_TITLE in t:
            marts.append("total")
        fc = cells[cells.file_id == f.file_id]
        fc = fc[fc.text.notna() | (fc.num.notna() & ~fc.num.isna())]
        for mart in marts:
            if mart in ("agri", "industry"):
                sheets = fc[fc.sheet == "Выдано"]
                if sheets.empty:
                    out[(mart, f.file_id)] = ("missing_sheet", None)
                    continue
                sheet = sheets[sheets.sheet_idx == sheets.sheet_idx.min()]
                width, grid = int(sheet.n_cols.max()), _grid(sheet)
                if mart == "agri":
                    lv = _filled(grid, (4, 5, 6), width)
                    found = set()
                    for c in range(width):
                        if any(lv[(r, c)] is None for r in (4, 5, 6)):
                            continue
                        header = f"{lv[(4, c)].strip()} | {lv[(5, c)].strip()} {lv[(6, c)].strip()}"
                        parts = header.split("|")
                        p = named(parts[0].strip()) if len(parts) == 2 else None
                        if p is not None:
                            found.add(p)
                    has_row = any(c == 0 and t is not None and "сельское" in t.lower() for (r, c), (t, _) in grid.items())
                else:
                    lv = _filled(grid, (3, 4), width)
                    found = set()
                    seen = {}
                    for c in range(width):
                        a, b = lv[(3, c)], lv[(4, c)]
                        base = f"col_{c}" if a is None or b is None else f"{a.strip()}_{b.strip()}"
                        k = seen.get(base, -1) + 1
                        seen[base] = k
                        p = _prefix_period(base if k == 0 else f"{base}_{k}")
                        if p is not None:
                            found.add(p)
                    has_row = True
            else:
                _, iss, rat = _total_sheets(fc, f.file_id)
                if iss is None or rat is None:
                    out[(mart, f.file_id)] = ("missing_sheet", None)
                    continue
                grid = _grid(fc[fc.sheet_idx == iss])
                found = {clean_mm_yy(t) for (r, c), (t, _) in grid.items()
                         if r == 3 and c >= 1 and t is not None and "." in t} - {None}
                has_row = True
            status = "no_periods" if not found else "no_data_row" if not has_row else "ok"
            out[(mart, f.file_id)] = (status, len(found))
    return out


def unmatched_labels(cells, landed, codes) -> dict:
    """``{(mart, label): (n_files, first_rank)}`` of labels that match no series code."""
    ranks = {r.file_id: int(r.file_rank) for r in landed.itertuples()}
    seen: dict = {}
    industry_files = set(landed[landed.title.apply(lambda t: INDUSTRY_TITLE in t)].file_id)
    known = {r.label.lower() for r in codes[(codes.mart == "industry") & codes.label.notna()].itertuples()}
    for fid in industry_files:
        sheets = cells[(cells.file_id == fid) & (cells.sheet == "Выдано")]
        if sheets.empty:
            continue
        sheet = sheets[sheets.sheet_idx == sheets.sheet_idx.min()]
        for r in sheet[(sheet.row >= 5) & (sheet.col == 0) & (sheet.kind == "text") & sheet.text.notna()].itertuples():
            desc = re.sub(r"^\d+\.\s*", "", re.sub(r"\s+", " ", r.text.strip()))
            if desc.lower() not in known:
                seen.setdefault(("industry", r.text), set()).add(fid)
    agri_files = landed[landed.title.apply(lambda t: AGRI_TITLE in t and not any(x in t for x in AGRI_EXCLUDES))]
    agri_known = set(codes[(codes.mart == "agri") & codes.label.notna()].label)
    for f in agri_files.itertuples():
        sheets = cells[(cells.file_id == f.file_id) & (cells.sheet == "Выдано")]
        if sheets.empty:
            continue
        sheet = sheets[sheets.sheet_idx == sheets.sheet_idx.min()]
        width, grid = int(sheet.n_cols.max()), _grid(sheet)
        lv = _filled(grid, (4, 5, 6), width)
        for c in range(1, width):
            if any(lv[(r, c)] is None for r in (4, 5, 6)):
                continue
            parts = f"{lv[(4, c)].strip()} | {lv[(5, c)].strip()} {lv[(6, c)].strip()}".split("|")
            if len(parts) == 2 and parts[1].strip() not in agri_known:
                seen.setdefault(("agri", parts[1].strip()), set()).add(f.file_id)
    return {k: (len(v), min(ranks[x] for x in v)) for k, v in seen.items()}


def _issued_sheets(cells, landed, mart: str):
    """``(file_id, cells by place, width)`` of each issued sheet of agri or industry reports."""
    for f in landed.itertuples():
        mine = INDUSTRY_TITLE in f.title if mart == "industry" else AGRI_TITLE in f.title and not any(x in f.title for x in AGRI_EXCLUDES)
        sheets = cells[(cells.file_id == f.file_id) & (cells.sheet == "Выдано")]
        if mine and not sheets.empty:
            sheet = sheets[sheets.sheet_idx == sheets.sheet_idx.min()]
            yield f.file_id, _grid(sheet), int(sheet.n_cols.max())


def _agri_cells(cells, landed, codes):
    """``(file_id, column, period label, TYPE, cell)`` of known series in agriculture rows."""
    labels = {r.label: int(r.type) for r in codes[(codes.mart == "agri") & codes.label.notna()].itertuples()}
    for file_id, grid, width in _issued_sheets(cells, landed, "agri"):
        hits = [r for (r, c), (t, _) in grid.items() if c == 0 and t is not None and "сельское" in t.lower()]
        levels = _filled(grid, (4, 5, 6), width)
        for c in range(1, width):
            if hits and all(levels[(r, c)] is not None for r in (4, 5, 6)):
                kind = labels.get(f"{levels[(5, c)].strip()} {levels[(6, c)].strip()}")
                if kind and (min(hits), c) in grid:
                    yield file_id, c, levels[(4, c)].strip(), kind, grid[(min(hits), c)]


def _industry_cells(cells, landed, codes):
    """``(file_id, row, column, period label, TYPE, cell)`` of known industries under sums; TYPE 0 marks a column."""
    known = {r.label.lower(): int(r.type) for r in codes[(codes.mart == "industry") & codes.label.notna()].itertuples()}
    for file_id, grid, width in _issued_sheets(cells, landed, "industry"):
        levels, seen = _filled(grid, (3, 4), width), set()
        for c in range(width):
            a, b = levels[(3, c)], levels[(4, c)]
            if a is None or b is None or (a.strip(), b.strip()) in seen:
                continue
            seen.add((a.strip(), b.strip()))
            if c == 0 or not b.strip().endswith("Сумма"):
                continue
            yield file_id, None, c, a.strip(), 0, None
            for (r, cc), cell in sorted(grid.items()):
                label = grid.get((r, 0), (None, None))[0]
                if cc == c and r >= 5 and label is not None:
                    kind = known.get(re.sub(r"^\d+\.\s*", "", re.sub(r"\s+", " ", label.strip())).lower())
                    if kind:
                        yield file_id, r, c, a.strip(), kind, cell


def cumulative(label: str):
    m = re.fullmatch(r"за\s(?:январь-(\w+)\s)?(\d{4})", label.lower())
    if not m or m[1] and m[1] not in MONTHS:
        return None
    return month_end(int(m[2]), MONTHS.index(m[1]) + 1 if m[1] else 12)


def published_totals(cells, landed, codes) -> dict:
    """``{(mart, file_id, TYPE, PERIOD): (published, computed, n_months, status)}``."""
    found = {}
    for file_id, _, label, kind, (text, number) in _agri_cells(cells, landed, codes):
        value = number if text is None else locale(text) if text.strip(" ") else None
        if cumulative(label) and value is not None:
            found[("agri", file_id, kind, cumulative(label))] = value
    for file_id, _, _, label, kind, cell in _industry_cells(cells, landed, codes):
        if kind and cumulative(label) and cell[0] is None:
            found.setdefault(("industry", file_id, kind, cumulative(label)), cell[1])
    months = {("agri", f, t, p): v for (f, p, t), v in agri_file_facts(cells, landed, codes)[0].items()}
    facts, _ = industry_mart(cells, landed, codes, per_file=True)
    months |= {("industry", f, t, p): v for (f, t, p, kind), v in facts.items() if kind == "month"}
    out = {}
    for (mart, f, t, end), value in found.items():
        part = [months.get((mart, f, t, month_end(end.year, m))) for m in range(1, end.month + 1)]
        held = [v for v in part if v is not None]
        total = sum(held) if held else None
        status = "incomplete" if len(held) < end.month else "ok" if abs(total - value) <= 1 else "mismatch"
        out[(mart, f, t, end)] = (value, total, len(held), status)
    return out


def reject_counts(cells, landed, codes) -> dict:
    """``{(mart, reason): (n_files, n_columns, n_cells)}`` of agri and industry reports."""
    found: dict = {}
    for (mart, file_id), (status, _) in layout_status(cells, landed).items():
        if status != "ok" and mart != "total":
            found.setdefault((mart, status), set()).add((file_id, None, None))
    for file_id, c, label, _, (text, _) in _agri_cells(cells, landed, codes):
        if named(label) and text is not None and locale(text) is None:
            found.setdefault(("agri", "not_numeric"), set()).add((file_id, c, 0))
    for file_id, r, c, label, kind, cell in _industry_cells(cells, landed, codes):
        if label.startswith("за"):
            continue
        if not kind and _prefix_period(label) is None:
            found.setdefault(("industry", "bad_period"), set()).add((file_id, c, None))
        if kind and _prefix_period(label) and cell[0] not in (None, "-") and _plain(cell[0]) is None:
            found.setdefault(("industry", "not_numeric"), set()).add((file_id, c, r))
    return {
        key: (len({f for f, _, _ in x}), len({(f, c) for f, c, _ in x if c is not None}), sum(r is not None for *_, r in x))
        for key, x in found.items()
    }
