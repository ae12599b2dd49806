"""Jobs over a folder of stored tables, one function per job taking (spark, tables_dir).

Each job chooses its run parameters from the data (``params``) and returns
its result as a DataFrame; ``<job>.sql`` beside the modules states the
expected result in DuckDB SQL where it can be stated exactly.
"""
