"""A feed service with made-up records for the tests; executors import this module by itself."""

from daybook.sources.feed_api import Transport


class MadeUpService(Transport):
    """Three records a day in pages of two, for days of May 2021."""

    def __init__(self, options):
        pass

    def get(self, workspace, feed, day, offset):
        if not day.startswith("2021-05"):
            return {"records": [], "error": "NOT_FOUND", "offset": None}
        ids = [f"{workspace}-{feed}-{day}-{i}" for i in range(2)] + [None]
        records = [{"id": f"r{i}", "fields": {"ID": x, "CREATED_AT": f"{day}T08:00:0{i}.000Z", "USER_ID": "u1"}} for i, x in enumerate(ids)]
        return {"records": records[2:], "offset": None} if offset else {"records": records[:2], "offset": "next"}
