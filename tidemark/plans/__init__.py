"""End-to-end queries, one module per job family: ``ratings``, ``weblogs``,
``sensors``, ``clicks`` and ``offsets``.  Each ``*_sql`` module beside them holds
reference SQL stating what the queries of that family return."""
