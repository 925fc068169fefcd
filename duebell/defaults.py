"""Default job settings, based on the sample consortium."""

from duebell.clock import Clock

SNAPSHOT_CLOCK = Clock.at("2024-01-15 11:00")
LIBRARY_NAMES = "NORTH, EAST"
FILE_PREFIX = "consortium"
GATEWAY_ADDRESS = "gateway@sms.example"
SENDER_ADDRESS = "notices@library.example"
STAFF_ADDRESS = "systems@library.example"
