"""The film catalogue: its schemas, its three document views, and the audits and models built on them."""
