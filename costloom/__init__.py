"""Cloud cost and SaaS usage reporting on PySpark.

``sources`` reads and writes tables, ``operators`` and ``models`` provide DataFrame transformations,
``plans`` and ``streaming`` contain the jobs that write results, and ``queries`` runs any of them on
a folder of input tables.
"""

__version__ = "0.1.0"
