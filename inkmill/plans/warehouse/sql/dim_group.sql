SELECT _id AS doc_id, data.id AS group_id, data.type, a.name, a.locked, a.website, a.ircServer AS irc_server,
    a.ircChannel AS irc_channel, a.discord, a.contactEmail AS contact_email, a.description, a.twitter,
    a.mangaUpdates AS manga_updates, a.official, a.verified, a.inactive, a.publishDelay AS publish_delay,
    read_time(a.createdAt) AS created_at, read_time(a.updatedAt) AS updated_at,
    read_integer(a.version) AS version
FROM (SELECT *, data.attributes AS a FROM group_docs WHERE data.id <> '')
