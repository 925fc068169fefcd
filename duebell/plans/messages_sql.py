"""DuckDB SQL equivalent of ``confirmation_messages``. Call number messages are omitted: they need an XML parser."""

from duebell.plans.common_sql import WITH_COMMON, subject_phone, utc

CONFIRMATION_MESSAGES_SQL = f"""{WITH_COMMON}
SELECT e.event_id, 'gateway@sms.example' AS to_address, '' AS bcc, 'notices@library.example' AS from_address,
       strftime({utc("e.event_time")}, '%a, %d %b %Y %H:%M:%S -0000') AS date_header,
       concat('EGTEST+', {subject_phone("m.value")}) AS subject, 'auto-generated' AS auto_submitted,
       concat('This is a test confirming your mobile number for ', o.name, ' is correct.') AS body
FROM event e JOIN patron p ON p.id = e.usr LEFT JOIN mobile m ON m.usr = p.id LEFT JOIN org_unit o ON o.id = p.home_ou
WHERE e.kind = 'test_sms'"""
