"""Report plans.  Each report takes a ``SupportTables`` bundle and parameters and
returns a lazy DataFrame; nothing here reads the clock or a config file.

Reports that can be stated in SQL carry an ``<NAME>_SQL`` constant: the same report,
written independently in DuckDB SQL over the tables registered as views under their
own names, with the default parameters.  The tests compare the two.
"""
