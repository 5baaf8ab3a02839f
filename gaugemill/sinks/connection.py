"""A persistent (keep-alive) HTTP connection."""

import http.client
import io
import urllib.error
import urllib.request


class PersistentConnection:
    """A ``urlopen``-style callable for one server. Each task gets a copy and connects once."""

    def __init__(self) -> None:
        self._connection: http.client.HTTPConnection | None = None

    def __getstate__(self) -> dict:
        return {"_connection": None}

    def __call__(self, request: urllib.request.Request, timeout: float) -> io.BytesIO:
        if self._connection is not None:
            try:
                return self._exchange(request)
            except ConnectionError:
                # Servers close idle connections. Document IDs make the retry idempotent.
                self._connection.close()
        is_https = request.type == "https"
        connection_cls = (
            http.client.HTTPSConnection if is_https else http.client.HTTPConnection
        )
        self._connection = connection_cls(request.host, timeout=timeout)
        return self._exchange(request)

    def _exchange(self, request: urllib.request.Request) -> io.BytesIO:
        self._connection.request(
            request.method, request.selector, request.data, request.headers
        )
        response = self._connection.getresponse()
        body = io.BytesIO(response.read())
        if not 200 <= response.status < 300:
            error_args = response.status, response.reason, response.headers, body
            raise urllib.error.HTTPError(request.full_url, *error_args)
        return body
