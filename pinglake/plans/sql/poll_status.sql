SELECT * EXCLUDE (entries), len(entries) AS vehicles FROM ${parsed_polls}
