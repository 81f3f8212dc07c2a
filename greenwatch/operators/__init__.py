"""DataFrame -> DataFrame operators. Key, date and value columns follow the
timeline schema; key lists are parameters so the same code serves a handful
of regions or millions of series."""
