"""Reading landing feeds, stamping lineage and writing lakehouse tables."""
