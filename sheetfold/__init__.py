"""sheetfold: turn published spreadsheet reports on bank lending into versioned time-series marts.

The library is organised by what each layer does:

* ``sources``   read the raw inputs: listing pages, fetched documents, decoded cells.
* ``functions`` Column -> Column expressions for labels, periods and numbers.
* ``operators`` DataFrame -> DataFrame building blocks over cell grids and fact tables.
* ``plans``     the end-to-end jobs (the three marts, discovery, audits, change feeds).
* ``streaming`` Structured Streaming variants of the landing and latest-value jobs.
* ``sinks``     warehouse appends, reject tables, CSV exports and snapshots.
"""
