-- Messages of the last :dias days (UTC date of the message) whose session has a known expiry.
SELECT *
FROM IDENTIFIER(:view)
WHERE conversation_expires_at IS NOT NULL
  AND to_date(message_timestamp) >= date_sub(:as_of, :dias)
