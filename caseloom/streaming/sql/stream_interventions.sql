-- uses: follow_up_events
SELECT * FROM follow_up_events
