"""The jobs, one package per business area.

A job is a function of a session and the folder of input tables, and returns a DataFrame. Jobs that
publish files also take ``out_dir``. Each package lists its jobs in ``__all__``; the DataFrame-level
steps behind them sit in the same modules, and ``sql.py`` states their results in DuckDB SQL.
"""
