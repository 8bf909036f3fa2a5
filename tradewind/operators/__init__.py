"""DataFrame-to-DataFrame operators over market tables.

Operators never collect data to the driver and never loop over items: each
one is a declarative plan over all regions and items at once, keyed by
``region_id`` and ``type_id``.
"""

KEY = ["region_id", "type_id"]
