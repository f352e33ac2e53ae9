"""Web session analytics by user, channel and time.

Two tables are joined on ``sessionid``. ``channels`` has ``(userid, sessionid, channel)`` and
``timestamps`` has ``(sessionid, ts)``. Neither has a unique key, and the timestamps can be heavily
skewed toward one session, so the reports pre-aggregate them before joining.
"""
