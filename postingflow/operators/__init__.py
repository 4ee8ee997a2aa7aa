"""DataFrame-to-DataFrame transformations. None of them accesses the store or depends on the current time.

Most are lazy. Those that number rows or iterate run eagerly and write to the shared checkpoint directory.
"""
