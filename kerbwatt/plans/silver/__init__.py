"""The silver layer: each raw source cleaned, typed and keyed to zones and months."""
