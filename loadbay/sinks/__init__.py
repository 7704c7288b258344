"""Writers for tables, exports and archives.

Writers never delete data. They replace an output by writing a new version alongside it and then
marking that version as current, so an interrupted job always leaves the previous one readable.
"""
