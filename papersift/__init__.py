"""papersift: Spark jobs that turn scraped journal PDFs into clean single-language training text.

Table operators take and return DataFrames (use them with ``df.transform``); scalar rules take and
return Columns. The ``jobs`` package wires them to the raw tables of a corpus folder.
"""

__version__ = "0.1.0"
